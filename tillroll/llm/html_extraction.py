"""Extract the main text of web pages using per-host wrapper induction.

Each host has one template, induced from all its distinct pages. Pages are partitioned into cohorts only
to bound task memory. If a host fits in one cohort, its template is learned within that cohort. Larger
hosts are parsed twice: once to count texts across all cohorts, and once to extract using those totals.
Rows whose duplicates alone would fill a cohort are deduplicated first, and the text is joined back to every copy.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract,
    when,
    xxhash64,
)

from tillroll.llm.host_templates import HostTotals, build_cohort_templates, digest
from tillroll.llm.page_furniture import Page
from tillroll.llm.tasks import ROW_BYTES, prepare_workers, get_column_type
from tillroll.llm.wrapper_induction import Wrapper
from tillroll.operators.lookups import lookup_join
from tillroll.sources.scratch import materialise

COHORT_BYTES = 2 * 2**20


def extract_main_text(pages: DataFrame, cohort_pages: int = 100) -> DataFrame:
    """Return ``page_id``, ``url``, the article ``text`` and its ``n_chars`` for each row of ``pages``.

    Blocks are joined with newlines in document order, with character references decoded and whitespace
    collapsed. If ``html`` is null, empty or has no content, the text is empty. For a host with a single
    page, extraction relies only on markup and text lengths. Pages with no host in their ``url`` form
    one group. Duplicate pages do not cause their content to be treated as boilerplate. Ties between
    content candidates go to the first. Other columns are ignored.
    """
    prepare_workers(pages.sparkSession)
    rows = pages.select(
        "page_id",
        "url",
        coalesce("html", lit("")).alias("html"),
        _parse_host().alias("host"),
    )
    rows = rows.withColumn("identity", xxhash64("page_id", "url", "html"))
    row_size = F.max(octet_length("html") + ROW_BYTES).alias("bytes")
    row_stats = materialise(
        rows.groupBy("host", "identity").agg(count("*").alias("copies"), row_size)
    )
    is_hot_key = (col("copies") > 1) & (col("copies") * col("bytes") > COHORT_BYTES)

    effective_copies = when(is_hot_key, 1).otherwise(col("copies"))
    required_cohorts = greatest(
        count("*") / cohort_pages, F.sum(effective_copies * col("bytes")) / COHORT_BYTES
    )
    large_hosts = materialise(
        row_stats.groupBy("host")
        .agg(ceil(required_cohorts).alias("cohorts"))
        .filter("cohorts > 1")
    )
    hot_keys = row_stats.filter(is_hot_key).select("identity")
    texts = (
        _extract_by_cohort(rows, large_hosts)
        if hot_keys.isEmpty()
        else _extract_deduplicated(rows, hot_keys, large_hosts)
    )
    return texts.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def _extract_by_cohort(rows: DataFrame, large_hosts: DataFrame) -> DataFrame:
    cohort_id = pmod("identity", coalesce("cohorts", lit(1)))
    bucketed = lookup_join(rows, large_hosts, "host", "left").withColumn(
        "cohort", cohort_id
    )
    if not large_hosts.isEmpty():
        # Each cohort of a large host gets an extra row, with null html, that holds the host's totals.
        bucketed = bucketed.unionByName(
            build_cohort_templates(bucketed.filter(isnotnull("cohorts"))),
            allowMissingColumns=True,
        )
    schema = f"identity long, page_id {get_column_type(rows, 'page_id')}, url string, text string"
    return (
        bucketed.drop("cohorts")
        .groupBy("host", "cohort")
        .applyInArrow(_extract_cohort, schema)
    )


def _extract_deduplicated(
    rows: DataFrame, hot_keys: DataFrame, large_hosts: DataFrame
) -> DataFrame:
    """Deduplicate rows whose identity is in ``hot_keys``, run ``_extract_by_cohort``, then restore the duplicates."""
    hot_rows, other_rows = (
        lookup_join(rows, hot_keys, "identity", how)
        for how in ("left_semi", "left_anti")
    )
    texts = materialise(
        _extract_by_cohort(other_rows.unionByName(hot_rows.distinct()), large_hosts)
    )
    hot_texts, other_texts = (
        lookup_join(texts, hot_keys, "identity", how)
        for how in ("left_semi", "left_anti")
    )
    return other_texts.unionByName(
        lookup_join(hot_rows.select("identity"), materialise(hot_texts), "identity")
    )


def _parse_host() -> Column:
    authority = regexp_extract(
        "url", r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1
    )
    return coalesce(lower(authority), lit(""))


def _extract_cohort(cohort: pa.Table) -> pa.Table:
    totals_rows = cohort.filter(cohort["html"].is_null())
    cohort = cohort.filter(cohort["html"].is_valid())
    sources = cohort["html"].cast(pa.binary()).to_pylist()
    pages = {
        html: Page.read(html.decode(errors="replace"))
        for html in sorted(set(sources), key=digest)
    }
    if len(totals_rows):
        wrapper = HostTotals(
            totals_rows["host"][0].as_py(), totals_rows["totals"][0].as_py()
        )
    else:
        wrapper = Wrapper(list(pages.values()))
    texts = {html: "\n".join(wrapper.extract(page)) for html, page in pages.items()}
    page_keys = cohort.select(["identity", "page_id", "url"])
    return page_keys.append_column(
        "text", pa.array(map(texts.get, sources), pa.string())
    )
