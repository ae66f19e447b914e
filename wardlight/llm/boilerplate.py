"""Line deduplication by relative frequency within a site, using only built-in Spark functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_size,
    array_union,
    btrim,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    lower,
    map_from_entries,
    pmod,
    spark_partition_id,
    split,
    struct,
    transform,
    try_element_at,
    try_parse_url,
    xxhash64,
)

from wardlight.llm.frames import Workspace, join_lookup, unused_name

# Number of hash buckets for each site's boilerplate, so that a line lookup scans only a few entries.
_BUCKETS = 64
_WHITE_SPACE = " \t\r\x0b\x0c"


def url_host(url: Column | str) -> Column:
    """Return the lowercased host of a URL, or null if it has none."""
    return lower(try_parse_url(url, lit("HOST")))


def _split_lines() -> Column:
    return split("text", "\n")


def _key(line: Column) -> Column:
    return xxhash64(btrim(line, lit(_WHITE_SPACE)))


def _bucket(key: Column) -> Column:
    return pmod(key, lit(_BUCKETS))


def boilerplate_lines(docs: DataFrame, site: Column, ratio: float) -> DataFrame:
    """Return ``site``, ``line`` (64-bit hash), ``pages`` (pages containing it) and ``site_pages`` per boilerplate line.

    Both counts come from one scan: a blank sentinel line is added to every page, so its count is the site's page count.
    Counts are partially aggregated before the shuffle, and a large site's lines are distributed across all partitions.
    """
    sentinel = _key(lit(""))
    line_keys = array_union(
        coalesce(transform(_split_lines(), _key), array()), array(sentinel)
    )
    counts = (
        docs.select(site.alias("site"), explode(line_keys).alias("line"))
        .groupBy("site", "line")
        .count()
    )
    with Workspace(docs.sparkSession, "boilerplate") as workspace:
        freqs = workspace.table(
            counts.filter("count > 1").withColumnRenamed("count", "pages")
        )
        sites = freqs.filter(col("line") == sentinel).select(
            "site", col("pages").alias("site_pages")
        )
        lines = join_lookup(
            freqs.filter(col("line") != sentinel),
            sites,
            {"site": col("site")},
            "of",
            col("line"),
        )
        line_stats = lines.select("site", "line", "pages", "of.site_pages")
        return workspace.result(
            line_stats.filter(col("pages") / col("site_pages") > ratio)
        )


def remove_boilerplate(
    docs: DataFrame, site: Column | str = "source", ratio: float = 0.02
) -> DataFrame:
    """Remove lines from ``text`` that appear on more than ``ratio`` of a site's pages, and on at least two pages.

    ``site`` is a column or an expression such as ``url_host("url")``. Text is split on line feeds and lines are trimmed
    for comparison; blank lines are always kept. All rows and other columns are preserved. Adds ``n_lines`` and
    ``n_dropped``, overwriting any existing columns with those names.

    Every row counts as a page, including duplicates and rows without text, and a line counts once per page. Rows with a
    null site are treated as one site. Null text stays null and has no lines; an all-boilerplate page becomes empty.

    A site's number of boilerplate lines is less than its mean lines per page divided by ``ratio``, so they fit in one
    row regardless of its page count. The texts are shuffled only if the whole lookup table is too large to broadcast.
    """
    site = col(site) if isinstance(site, str) else site
    lines = boilerplate_lines(docs, site, ratio)
    buckets = lines.groupBy("site", _bucket(col("line")).alias("bucket")).agg(
        collect_list("line").alias("lines")
    )
    lookup = buckets.groupBy("site").agg(
        map_from_entries(collect_list(struct("bucket", "lines"))).alias("lines")
    )

    lookup_col, lines_col, content_col = (
        unused_name(docs, name) for name in ("boilerplate", "lines", "kept")
    )

    def is_content(line: Column) -> Column:
        bucket = try_element_at(col(lookup_col)["lines"], _bucket(_key(line)))
        return ~coalesce(array_contains(bucket, _key(line)), lit(False))

    joined = join_lookup(
        docs, lookup, {"site": site}, lookup_col, spread_by=spark_partition_id()
    )
    cleaned = joined.withColumn(lines_col, _split_lines()).withColumn(
        content_col, F.filter(lines_col, is_content)
    )
    return cleaned.withColumns(
        {
            "text": array_join(content_col, "\n"),
            "n_lines": coalesce(array_size(lines_col), lit(0)).cast("long"),
            "n_dropped": coalesce(
                array_size(lines_col) - array_size(content_col), lit(0)
            ).cast("long"),
        }
    ).drop(lookup_col, lines_col, content_col)
