"""Find near-duplicate groups with an exact Jaccard self-join on word shingles.

1. Order shingles by their rarity in the corpus, and deduplicate identical sets.
2. Index each set by its token-combination prefix (``prefix_signatures``).
3. Group each set by its *pivot*, the most typical set with which it shares a signature. Partition the
   groups into tiles of bounded size, and verify each tile together with the pivot. This resolves
   a group of near duplicates in linear time, regardless of its size.
4. Compare sets that share a signature but are not yet connected, tile by tile.

Step 4 makes the result exact. No step materialises all pairs in a group.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillroll.llm.arrays import row_sums, unpack
from tillroll.llm.set_verification import SetBatch, find_component_roots
from tillroll.llm.shingle_sets import build_shingle_sets
from tillroll.llm.tasks import Store, working_tables
from tillroll.operators.components import connected_components
from tillroll.operators.lookups import find_hot_keys, salted_join
from tillroll.sources.scratch import materialise

# Target token count per tile. Each set adds a fixed overhead, which also bounds the number of sets per tile.
TILE_TOKENS = 400_000
TOKENS_PER_SET = 200

_RANK_BITS = 44


def find_near_duplicate_groups(
    docs: DataFrame, width: int = 5, threshold: Fraction | float = Fraction(4, 5)
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for each row of ``docs``.

    Text is split into words on ASCII whitespace, with A-Z lowercased. A document's set holds its distinct
    shingles of ``width`` words; a shorter text is one shingle. Two documents match when the Jaccard
    similarity of their sets, computed on 64-bit hashes, is at least ``threshold``. ``component_id`` is the
    smallest id in the connected component of matches, and ``component_size`` is its row count.

    Text that is null or has no words matches nothing. Each row is compared using its own text, so
    duplicate rows match each other. ``component_id`` is null only if every id in the component is null.
    Other columns are ignored, and empty input gives an empty result. Evaluation is eager.
    """
    threshold = Fraction(threshold).limit_denominator(10_000)
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be positive, and threshold above 0 and at most 1")
    with working_tables(docs.sparkSession) as store:
        rows = store(build_shingle_sets(docs, width, threshold))
        nonempty_docs = rows.filter(isnotnull("digest"))
        empty_docs = rows.filter(isnull("digest"))
        sets = store(_deduplicate_sets(nonempty_docs))
        components = _assign_component_ids(
            sets, _ComponentLabeler(sets, threshold, store).labels(), store
        )

        hot_digests = find_hot_keys(sets.select("digest", "copies"))
        labelled_docs = salted_join(
            nonempty_docs.select("doc_id", "size", "digest"),
            components,
            "digest",
            hot_digests,
        )
        all_docs = labelled_docs.drop("digest").union(
            empty_docs.select("doc_id", "size", "doc_id", lit(1))
        )
        return materialise(
            all_docs.toDF("doc_id", "n_shingles", "component_id", "component_size")
        )


def _deduplicate_sets(rows: DataFrame) -> DataFrame:
    first_values = [first(name).alias(name) for name in ("size", "tokens", "levels")]
    sets = rows.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("copies"), *first_values
    )
    return sets.withColumn("set_id", monotonically_increasing_id())


def _assign_component_ids(
    sets: DataFrame, labels: DataFrame, store: Store
) -> DataFrame:
    labelled = sets.select("set_id", "digest", "first_id", "copies").join(
        labels, "set_id", "left"
    )
    labelled = store(labelled.withColumn("label", coalesce("label", "set_id")))
    agg_exprs = F.min("first_id").alias("component_id"), F.sum("copies").alias(
        "component_size"
    )
    components = salted_join(
        labelled,
        labelled.groupBy("label").agg(*agg_exprs),
        "label",
        _find_hot_keys(labelled, "label"),
    )
    return components.select("digest", "component_id", "component_size")


class _ComponentLabeler:
    """Labels distinct sets so that two share a label if and only if they are in the same connected component."""

    def __init__(self, sets: DataFrame, threshold: Fraction, store: Store):
        self.sets = sets.select("set_id", "size", "tokens", "levels")
        self.threshold = threshold
        self.store = store
        postings = store(_build_postings(sets, threshold))
        signature_stats = postings.groupBy("signature").agg(
            count("*").alias("holders"), F.min("rank").alias("best_rank")
        )
        shared_signatures = store(signature_stats.filter(col("holders") > 1))
        self.hot_signatures = find_hot_keys(
            shared_signatures.select("signature", "holders")
        )
        self.postings = store(
            salted_join(
                postings,
                shared_signatures.drop("holders"),
                "signature",
                self.hot_signatures,
            )
        )

    def labels(self) -> DataFrame:
        """Return ``set_id`` and ``label`` for each set that shares a signature with another set."""
        members = self._tiled(self._settled_at_home())
        probes = self.store(self._visits(members))
        if not probes.isEmpty():
            members = self._merged(
                members, self.store(self._verified(self._meetings(members, probes)))
            )
        return members.select("set_id", "label")

    def _settled_at_home(self) -> DataFrame:
        """Verify sets within their pivot groups, and assign each a ``label`` and a ``group``.

        Only odd-numbered groups can contain unverified candidate pairs.
        """
        pivot_groups = self.postings.groupBy("set_id", "rank", "size").agg(
            F.min("best_rank").alias("group")
        )
        members = self._tiled(pivot_groups)
        tiles = members.select("group", "tiles", "tile").distinct()
        pivots = tiles.join(
            members.select("set_id", "rank"), col("group") == col("rank")
        )
        assignments = members.select(*pivots.columns, lit(True).alias("resident"))
        assignments = assignments.union(pivots.withColumn("resident", lit(False)))
        verified = self.store(
            self._verified(
                assignments.withColumns({"label": col("set_id"), "party": lit(0)})
            )
        )

        # In a multi-tile group, sets not connected to the pivot still need comparing with the other tiles.
        is_unresolved = (col("tiles") > 1) & ~col("with_first")
        group = (2 * col("group") + is_unresolved.cast("long")).alias("group")
        labelled = verified.filter("resident").select(
            "set_id", "rank", "size", col("root").alias("label"), group
        )
        # A pivot that is a member of another group connects the labels it received in both groups.
        pivot_roots = (
            verified.filter(~col("resident"))
            .select("set_id", col("root").alias("label"))
            .distinct()
        )
        member_roots = verified.filter("resident").select("set_id", "root")
        return self._merged(labelled, pivot_roots.join(member_roots, "set_id"))

    def _tiled(self, members: DataFrame) -> DataFrame:
        """Add each group's token ``volume`` and number of ``tiles``, and assign each set to a ``tile``."""
        members = self.store(members)
        group_stats = members.groupBy("group").agg(
            _token_volume().alias("volume"), _partition_count().alias("tiles")
        )
        joined = salted_join(
            members, group_stats, "group", _find_hot_keys(members, "group")
        )
        return self.store(joined.withColumn("tile", _assign_partition("tiles")))

    def _visits(self, members: DataFrame) -> DataFrame:
        """Find the candidate groups each set must probe for new matches: larger groups, or its own if unresolved."""
        member_postings = self.postings.select("set_id", "signature", "reach").join(
            members, "set_id"
        )
        group_stats = struct(
            col("group"),
            F.max("volume").alias("volume"),
            F.max("tiles").alias("tiles"),
            F.min("size").alias("size"),
            F.max("reach").alias("reach"),
            when(F.min("label") == F.max("label"), F.min("label")).alias("only_label"),
        )
        target_groups = (
            member_postings.groupBy("signature", "group")
            .agg(group_stats.alias("host"))
            .drop("group")
        )
        is_larger = struct("host.volume", "host.group") > struct("volume", "group")
        is_own_unresolved = (col("host.group") == col("group")) & (
            col("group") % 2 == 1
        )
        passes_size_filter = (col("host.size") <= col("reach")) & (
            col("size") <= col("host.reach")
        )
        return (
            salted_join(
                member_postings, target_groups, "signature", self.hot_signatures
            )
            .filter(
                (is_larger | is_own_unresolved)
                & passes_size_filter
                & ~col("host.only_label").eqNullSafe(col("label"))
            )
            .select("set_id", "rank", "size", "label", "host.group", "host.tiles")
            .distinct()
        )

    def _meetings(self, members: DataFrame, probes: DataFrame) -> DataFrame:
        """Split each group's probes into batches (``party``) of bounded size, and pair every batch with every tile."""
        batch_counts = probes.groupBy("group").agg(_partition_count().alias("parties"))
        probe_sets = salted_join(
            probes, batch_counts, "group", _find_hot_keys(probes, "group")
        )
        target_sets = salted_join(
            members, batch_counts, "group", _find_hot_keys(members, "group")
        )
        columns = "set_id", "rank", "label", "group"
        replicated_targets = target_sets.select(
            *columns, "tile", _explode_partition_ids("parties").alias("party")
        )
        return replicated_targets.union(
            probe_sets.select(
                *columns, _explode_partition_ids("tiles"), _assign_partition("parties")
            )
        )

    def _verified(self, assignments: DataFrame) -> DataFrame:
        """Verify candidates within each (``group``, ``tile``, ``party``) partition.

        Add ``root``, the label of the set's local component root, and ``with_first``, whether that root
        is the partition's first set.
        """
        threshold = self.threshold
        candidates = assignments.join(self.sets, "set_id")

        def verify_partition(partition: pa.Table) -> pa.Table:
            partition = partition.sort_by(
                [("rank", "ascending"), ("set_id", "ascending")]
            )
            roots = find_component_roots(partition, threshold)
            result = partition.drop_columns(["tokens", "levels"]).append_column(
                "root", partition["label"].take(roots)
            )
            return result.append_column("with_first", pa.array(roots == 0))

        schema = (
            candidates.drop("tokens", "levels")
            .schema.add("root", "long")
            .add("with_first", "boolean")
        )
        return candidates.groupBy("group", "tile", "party").applyInArrow(
            verify_partition, schema
        )

    def _merged(self, members: DataFrame, links: DataFrame) -> DataFrame:
        """Merge labels that are connected by the (``label``, ``root``) edges in ``links``."""
        links = (
            links.filter(col("label") != col("root")).select("label", "root").distinct()
        )
        edges = self.store(links.union(links.select("root", "label")))
        if edges.isEmpty():
            return members
        label_mapping = connected_components(edges).toDF("label", "merged")
        joined = salted_join(
            members, label_mapping, "label", _find_hot_keys(members, "label"), "left"
        )
        return joined.withColumn("label", coalesce("merged", "label")).drop("merged")


def _build_postings(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Build an inverted index with one row per set and signature. Sets with more frequent tokens get a lower ``rank``."""

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch.slice(start, 256)
            for batch in batches
            for start in range(0, len(batch), 256)
        ):
            batch = SetBatch(rows, threshold)
            rarity = (64 - row_sums(batch.levels, batch.offsets) / batch.sizes) * 2**11
            tie_breakers = unpack(rows["digest"], np.int64)[0][::2] & (
                2**_RANK_BITS - 1
            )
            ranks = rarity.astype(np.int64) << _RANK_BITS | tie_breakers
            set_rows = (
                rows.select(["set_id", "size"])
                .append_column("rank", pa.array(ranks))
                .take(batch.signature_owners)
            )
            postings = set_rows.append_column(
                "signature", pa.array(batch.signatures.view(np.int64))
            )
            yield postings.append_column("reach", pa.array(batch.reaches))

    index_input = sets.select("set_id", "size", "digest", "tokens", "levels")
    return index_input.mapInArrow(
        index_batches, "set_id long, size long, rank long, signature long, reach long"
    )


def _find_hot_keys(rows: DataFrame, key: str) -> DataFrame:
    return find_hot_keys(rows.groupBy(key).count())


def _token_volume() -> Column:
    return F.sum(col("size") + TOKENS_PER_SET)


def _partition_count() -> Column:
    return least(ceil(_token_volume() / TILE_TOKENS), count("*"))


def _assign_partition(parts: str) -> Column:
    return pmod(xxhash64("rank"), col(parts))


def _explode_partition_ids(parts: str) -> Column:
    return explode(sequence(lit(0).cast("long"), col(parts) - 1))
