"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, struct, xxhash64

from tillroll.operators.lookups import lookup_join
from tillroll.sources.scratch import materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` a ``component``, given a materialised two-column table with both directions of every edge.

    Each iteration merges every node into the lowest-hash node among itself and its neighbours. This
    removes a constant fraction of the nodes, so even a long path converges in O(log n) iterations.
    No single task collects all edges of a high-degree node or all nodes of a giant component.
    """
    edges = edges.toDF("node", "neighbour")
    mappings = []
    while True:
        mapping = materialise(_merge_step(edges, seed=len(mappings)))
        mappings.append(mapping)
        relabelled = lookup_join(edges, mapping.toDF("node", "from"), "node")
        relabelled = lookup_join(
            relabelled, mapping.toDF("neighbour", "to"), "neighbour", keys_from=edges
        ).select("from", "to")
        edges = materialise(
            relabelled.filter(col("from") != col("to"))
            .toDF("node", "neighbour")
            .distinct()
        )
        if edges.isEmpty():
            break

    components = mappings.pop()
    for previous_mapping in reversed(mappings):
        joined = lookup_join(
            previous_mapping,
            components.toDF("component", "merged_into"),
            "component",
            "left",
        )
        components = materialise(
            joined.select(
                "node", coalesce("merged_into", "component").alias("component")
            )
        )
    return components


def _merge_step(edges: DataFrame, seed: int) -> DataFrame:
    def build_sort_key(col_name: str) -> Column:
        return struct(
            xxhash64(col_name, lit(seed)).alias("hash"), col(col_name).alias("node")
        )

    representative = F.min(least(build_sort_key("node"), build_sort_key("neighbour")))
    return edges.groupBy("node").agg(representative["node"].alias("component"))
