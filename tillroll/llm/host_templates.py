"""Build a single template for a host whose pages span multiple cohorts.

The host's distinct shapes are aligned in groups, and the resulting wrappers are merged iteratively
until one remains. Spark then counts the texts in each wrapper slot across the host's distinct pages,
and joins each cohort to the totals of the slots its pages use. Only shapes and digests are shuffled.
"""

import json
from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    map_from_entries,
    min_by,
    octet_length,
    pmod,
    struct,
    substring,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillroll.llm.page_furniture import Page
from tillroll.llm.tasks import Store, map_slices, working_tables
from tillroll.llm.wrapper_induction import (
    CHAR_WEIGHT,
    CONSTANT_SHARE,
    Shape,
    Slot,
    Template,
    align_shapes,
    extract_page_shape,
)
from tillroll.operators.lookups import lookup_join
from tillroll.sources.scratch import materialise

GROUP_SHAPES = 500
GROUP_BYTES = 2 * 2**20

_DIGEST_BYTES = 12
_ID_TYPE = pa.binary()

# Each position (``place``) in a page's shape has one entry per distinct text, plus a null-text entry for its node count.
_ENTRY_TYPE = pa.struct(
    {"place": _ID_TYPE, "text": _ID_TYPE, "chars": pa.int64(), "nodes": pa.int64()}
)
_OUTLINE_TYPE = pa.struct(
    {
        "source": _ID_TYPE,
        "content": _ID_TYPE,
        "layout": _ID_TYPE,
        "shape": pa.string(),
        "entries": pa.list_(_ENTRY_TYPE),
    }
)
_OUTLINE_SCHEMA = pa.schema(
    {"host": pa.string(), "cohort": pa.int64(), "page": _OUTLINE_TYPE}
)
_WRAPPER_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "shape": pa.string(),
        "placed": pa.list_(pa.struct({"place": _ID_TYPE, "slot": _ID_TYPE})),
        "paths": pa.list_(pa.struct({"slot": _ID_TYPE, "path": pa.list_(_ID_TYPE)})),
    }
)


def build_cohort_templates(pages: DataFrame) -> DataFrame:
    """Compute the host-wide ``totals`` for ``HostTotals`` from the pages' ``html``, one row per ``host`` and ``cohort``."""
    with working_tables(pages.sparkSession) as store:
        sources = pages.select("host", "cohort", col("html").alias("text"))
        outlines = map_slices(
            sources, _build_outline_batches, from_arrow_schema(_OUTLINE_SCHEMA).toDDL()
        )
        outlines = store(outlines.select("host", "cohort", "page.*"))
        slot_mapping, paths = _build_host_wrappers(
            outlines.select("host", "shape"), store
        )

        distinct_pages = outlines.groupBy("content").agg(
            min_by("entries", "source").alias("entries")
        )
        entries = lookup_join(
            distinct_pages.select(inline("entries")), slot_mapping, "place"
        )
        agg_exprs = (
            count("*").alias("pages"),
            F.max("chars").alias("chars"),
            F.sum("nodes").alias("nodes"),
        )
        totals = _aggregate_slot_totals(
            store(entries.groupBy("slot", "text").agg(*agg_exprs)), paths, store
        )

        place_totals = struct(
            "place", "pages", "nodes", "varying_chars", "novelty", "constant"
        )
        layouts = lookup_join(slot_mapping, totals, "slot").withColumn(
            "layout", substring("place", 1, _DIGEST_BYTES)
        )
        layouts = store(
            layouts.groupBy("layout").agg(collect_list(place_totals).alias("totals"))
        )
        cohort_layouts = lookup_join(
            outlines.select("host", "cohort", "layout").distinct(), layouts, "layout"
        )
        return materialise(
            cohort_layouts.groupBy("host", "cohort").agg(
                flatten(collect_list("totals")).alias("totals")
            )
        )


class HostTotals:
    """Host-wide statistics for the slots used by one cohort."""

    def __init__(self, host: str, totals: list[dict]):
        self.host = host
        self.totals = {
            stats["place"]: stats | {"constant": dict(stats["constant"])}
            for stats in totals
        }

    def extract(self, page: Page) -> list[str]:
        """Extract the content blocks from a page in the cohort."""
        shape, places = extract_page_shape(page)
        layout_hash = _hash_layout(self.host, json.dumps(shape))
        slot_by_node = {}
        for index, nodes in enumerate(places):
            slot = Slot((nodes[0].tag, nodes[0].names))
            # A slot has no totals if all its pages were dropped as duplicates of other pages' text.
            if stats := self.totals.get(_place(layout_hash, index)):
                slot.pages, slot.nodes = stats["pages"], stats["nodes"]
                slot.varying_chars, slot.novelty = (
                    stats["varying_chars"],
                    stats["novelty"],
                )
                if constant_counts := stats["constant"]:
                    slot.pages_with.update(
                        {
                            node.text: constant_counts.get(
                                digest(node.text.encode()), 0
                            )
                            for node in nodes
                        }
                    )
            slot_by_node.update(dict.fromkeys(nodes, slot))
        return Template(slot_by_node, slot_by_node[page.root].nodes).extract(page)


def digest(content: bytes) -> bytes:
    """Return a short BLAKE2b hash of ``content``."""
    return blake2b(content, digest_size=_DIGEST_BYTES).digest()


def _hash_layout(host: str, shape_json: str) -> bytes:
    return digest(f"{host}/{shape_json}".encode())


def _place(layout_hash: bytes, index: int) -> bytes:
    return layout_hash + index.to_bytes(4)


def _build_outline_batches(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    pages = list(
        zip(
            rows["host"].to_pylist(),
            rows["text"].cast(pa.binary()).to_pylist(),
            strict=True,
        )
    )
    outlines = {page: _build_outline(*page) for page in set(pages)}
    yield rows.select(["host", "cohort"]).append_column(
        "page", pa.array(map(outlines.get, pages), _OUTLINE_TYPE)
    )


def _build_outline(host: str, html: bytes) -> tuple:
    page = Page.read(html.decode(errors="replace"))
    shape, places = extract_page_shape(page)
    shape_json = json.dumps(shape)
    layout_hash = _hash_layout(host, shape_json)
    entries = []
    for index, nodes in enumerate(places):
        place_id = _place(layout_hash, index)
        entries.append((place_id, None, 0, len(nodes)))
        entries += [
            (place_id, digest(text.encode()), len(text), 0)
            for text in {node.text for node in nodes}
            if text
        ]
    content = "\n".join(node.text for node in page.root.walk() if node.text)
    return (
        digest(html),
        digest(f"{host}/{content}".encode()),
        layout_hash,
        shape_json,
        entries,
    )


def _build_host_wrappers(
    shapes: DataFrame, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Return the mapping from each ``place`` to its host wrapper's ``slot``, and each slot's ``path`` from the root."""
    required_groups = ceil(
        greatest(count("*") / GROUP_SHAPES, F.sum(octet_length("shape")) / GROUP_BYTES)
    )
    # Cap the group count so that each pass at least halves a host's shape count, regardless of shape size.
    num_groups = least(required_groups, floor(count("*") / 2)).alias("groups")
    slot_mapping, paths = None, []
    while True:
        shapes = store(shapes.distinct())
        split_hosts = store(shapes.groupBy("host").agg(num_groups).where("groups > 1"))
        bucketed = lookup_join(shapes, split_hosts, "host", "left").withColumn(
            "group", pmod(xxhash64("shape"), "groups")
        )
        wrappers = store(
            bucketed.groupBy("host", "group").applyInArrow(
                _align_group, from_arrow_schema(_WRAPPER_SCHEMA)
            )
        )
        paths.append(wrappers.select(inline("paths")))
        pass_mapping = wrappers.select(inline("placed"))
        if slot_mapping is None:
            slot_mapping = pass_mapping
        else:
            remapped = lookup_join(
                slot_mapping, pass_mapping.toDF("slot", "merged"), "slot", "left"
            )
            slot_mapping = store(
                remapped.select("place", coalesce("merged", "slot").alias("slot"))
            )
        if split_hosts.isEmpty():
            return slot_mapping, reduce(DataFrame.union, paths)
        shapes = wrappers.where(isnotnull("shape")).select("host", "shape")


def _align_group(group: pa.Table) -> pa.Table:
    """Align a group of shapes into one wrapper.

    Emit the slot paths if this is the host's only group. Otherwise emit the merged shape for the next pass.
    """
    host = group["host"][0].as_py()
    layouts = {
        _as_shape(json.loads(shape)): _hash_layout(host, shape)
        for shape in group["shape"].to_pylist()
    }
    root, slots_by_shape = align_shapes(layouts)
    merged_shape = json.dumps(root.shape())
    layout_hash = _hash_layout(host, merged_shape)
    paths = list(root.paths())
    slot_ids = {
        path[-1]: _place(layout_hash, index) for index, path in enumerate(paths)
    }
    slot_mapping = [
        (_place(layouts[shape], i), slot_ids[slot])
        for shape in layouts
        for i, slot in enumerate(slots_by_shape[shape])
    ]
    wrapper = {"host": host, "placed": slot_mapping}
    if group["group"][0].is_valid:
        wrapper["shape"] = merged_shape
    else:
        wrapper["paths"] = [
            (slot_ids[path[-1]], [slot_ids[slot] for slot in path]) for path in paths
        ]
    return pa.Table.from_pylist([wrapper], _WRAPPER_SCHEMA)


def _as_shape(lists: list) -> Shape:
    return tuple(lists[0]), tuple(map(_as_shape, lists[1]))


def _aggregate_slot_totals(
    counts: DataFrame, paths: DataFrame, store: Store
) -> DataFrame:
    """Aggregate counts per ``slot`` and ``text`` into ``Slot`` statistics and each slot's candidate constant texts."""
    page_count = col("pages")
    is_text = isnotnull("text")
    slot_stats = store(
        counts.groupBy("slot").agg(
            F.max(when(~is_text, page_count)).alias("pages"),
            F.sum("nodes").alias("nodes"),
            F.sum(
                expr(f"chars * {CHAR_WEIGHT} div pages").cast("decimal(38, 0)")
            ).alias("own_chars"),
            try_divide(F.sum("chars"), F.sum(col("chars") * page_count)).alias(
                "novelty"
            ),
        )
    )
    thresholds = slot_stats.select("slot", (CONSTANT_SHARE * page_count).alias("least"))
    constant_texts = lookup_join(
        counts.where(is_text & (page_count > 1)), thresholds, "slot"
    ).where(page_count >= col("least"))
    path_chars = lookup_join(
        paths, slot_stats.select("slot", "own_chars").where("own_chars > 0"), "slot"
    )
    partial_totals = (
        slot_stats.drop("own_chars")
        .unionByName(
            path_chars.select(explode("path").alias("slot"), "own_chars"),
            allowMissingColumns=True,
        )
        .unionByName(
            constant_texts.select("slot", struct("text", "pages").alias("entry")),
            allowMissingColumns=True,
        )
    )
    return store(
        partial_totals.groupBy("slot").agg(
            *[F.max(name).alias(name) for name in ("pages", "nodes", "novelty")],
            coalesce(F.sum("own_chars").cast("double"), lit(0.0)).alias(
                "varying_chars"
            ),
            map_from_entries(collect_list("entry")).alias("constant"),
        )
    )
