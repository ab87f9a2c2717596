"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "block size digest key row token result score rejected ids decoded matches n_lines n_dropped quality "
    "lost_keys place rest identity content original payload host cohorts count _salt"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "x",
    "ÉCOLE École école\u00a0no\u2003break",
    "\x00 \x1f 😀 漢字",
    "...",
]


def generate_words(
    seed: int, n_words: int, syllables: str = "ba ke di fo gu la me ni po ru sa te"
) -> list[str]:
    """Generate words from random syllables, deterministically for a given seed."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return [
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def text_of(seed: int, n_words: int, **kwargs) -> str:
    """Return the output of ``generate_words`` joined with spaces."""
    return " ".join(generate_words(seed, n_words, **kwargs))


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only, treating null as an empty string."""
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a constant column for each name in ``CONFLICTING_COLUMN_NAMES``."""
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra")))


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` pairs and add the conflicting columns."""
    return add_conflicting_columns(
        spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)
    )


def collect_by_id(df: DataFrame, id_column: str = "doc_id") -> dict[int | None, Row]:
    """Collect rows into a dict keyed by ``id_column``."""
    return {row[id_column]: row for row in df.collect()}
