"""Lookup joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    try_divide,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tillroll.sources.scratch import materialise

MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_BYTES = 64 * 2**20

# A key gets one salt per 1 / PARTS of the total rows, so fewer than PARTS keys get multiple salts.
PARTS = 10_000
MIN_ROWS_PER_SALT = 50

# Maximum size of the prefilter bitmap, in 64-bit words.
SCREEN_WORDS = 2**21

_KEY = "_key"
_SALT = "_salt"
_SALTS = "_salts"
_HOT_KEY = "_hot_key"


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join with a narrow ``lookup_df`` that has few rows per ``key``.

    Eagerly measures the lookup table and broadcasts it if it is small, otherwise uses ``salted_join``.
    If ``rows`` is expensive to compute, pass ``keys_from`` as a cheaper source for detecting its hot keys.
    """
    if fits_broadcast(lookup_df):
        return rows.join(broadcast(lookup_df), key, how)
    counts = (rows if keys_from is None else keys_from).groupBy(key).count()
    return salted_join(rows, lookup_df, key, materialise(find_hot_keys(counts)), how)


def null_safe_anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join ``rows`` with ``keys`` on all columns of ``keys``, treating nulls as equal.

    A small key set is broadcast. For a large one, a bitmap of key hashes is broadcast instead, and only
    candidate matches are shuffled.
    """
    keyed_rows = rows.withColumn(_KEY, struct(*keys.columns))
    excluded_keys = keys.select(struct(*keys.columns).alias(_KEY))
    if fits_broadcast(excluded_keys):
        return keyed_rows.join(broadcast(excluded_keys), _KEY, "left_anti").select(
            rows.columns
        )
    candidates, unmatched = prefilter_by_key(keyed_rows, excluded_keys, _KEY)
    return unmatched.unionByName(
        lookup_join(candidates, excluded_keys.distinct(), _KEY, "left_anti")
    ).select(rows.columns)


def prefilter_by_key(
    rows: DataFrame, lookup_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches with a Bloom filter, without shuffling them."""
    word_index = pmod(shiftright(xxhash64(key), 6), lit(SCREEN_WORDS))
    bit_mask = expr(f"shiftleft(1L, int(xxhash64({key}) & 63))")
    bitmap = lookup_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    joined = rows.join(broadcast(bitmap), word_index == col("_word"), "left")
    is_candidate = coalesce("_bits", lit(0)).bitwiseAND(bit_mask) != 0
    return joined.filter(is_candidate).select(rows.columns), joined.filter(
        ~is_candidate
    ).select(rows.columns)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the row count and estimated size are within the broadcast limits. Triggers a Spark job."""
    row_bytes = sum(map(_estimate_value_bytes, df.schema), lit(0).cast("long"))
    n_rows, n_bytes = df.agg(count("*"), F.sum(row_bytes)).first()
    return n_rows <= MAX_BROADCAST_ROWS and (n_bytes or 0) <= MAX_BROADCAST_BYTES


def find_hot_keys(counts: DataFrame) -> DataFrame:
    """Return the keys that need salting (fewer than ``PARTS``), given a two-column table of keys and row counts."""
    total_rows = counts.toDF("key", "all_rows").agg(F.sum("all_rows")).scalar()
    salt_count = ceil(
        least(
            try_divide(col("rows") * PARTS, total_rows), col("rows") / MIN_ROWS_PER_SALT
        )
    )
    return (
        counts.toDF(_HOT_KEY, "rows")
        .select(_HOT_KEY, salt_count.cast("int").alias(_SALTS))
        .filter(col(_SALTS) > 1)
    )


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    hot_keys: DataFrame,
    how: str = "inner",
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Perform a shuffle join that salts hot keys and replicates their lookup rows once per salt.

    ``hot_keys`` comes from ``find_hot_keys``. ``also_on`` lists additional join keys.
    """

    def with_salt_count(df: DataFrame) -> DataFrame:
        return df.join(
            broadcast(hot_keys), col(key).eqNullSafe(col(_HOT_KEY)), "left"
        ).fillna({_SALTS: 1})

    # Salting by partition ID also distributes exact duplicates, and a retried task gets the same salt.
    salted_rows = with_salt_count(rows).select(
        *rows.columns, (spark_partition_id() % col(_SALTS)).alias(_SALT)
    )
    exploded_salts = explode(sequence(lit(0), col(_SALTS) - 1))
    replicated_lookup = with_salt_count(lookup_df).select(
        *lookup_df.columns, exploded_salts.alias(_SALT)
    )
    return salted_rows.join(replicated_lookup, [key, *also_on, _SALT], how).drop(_SALT)


def _estimate_value_bytes(column: StructField) -> Column:
    if isinstance(
        column.dataType, StringType | BinaryType | ArrayType | MapType | StructType
    ):
        return coalesce(octet_length(col(column.name).cast("string")), lit(0)) + 8
    return lit(8)
