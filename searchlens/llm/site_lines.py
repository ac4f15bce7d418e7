"""Removal of boilerplate lines by how many of a site's pages carry them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.sources.staging import Staging

# Ordinary lines recur by chance on up to 0.09% of a large site's pages.
MAX_SHARE = 0.001
MIN_PAGES = 5


def boilerplate_lines(docs: DataFrame, max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES) -> DataFrame:
    """``(source, listed)``: hashes of the lines on over ``max_share`` of a site's pages.

    A site has at most (mean lines per page / ``max_share``) such lines, however
    many pages it has. A line on fewer than ``min_pages`` pages is never listed.
    """
    lines = F.filter(F.split("text", "\n"), lambda line: F.trim(line) != "")
    hashed = F.array_distinct(F.transform(lines, lambda line: F.xxhash64(line)))
    pages = docs.groupBy("source").agg(F.count(F.lit(1)).alias("n_pages"))
    carried = docs.select("source", F.explode(hashed).alias("line")).groupBy("source", "line").agg(
        F.count(F.lit(1)).alias("n")
    )
    common = carried.where(F.col("n") >= min_pages).join(
        pages.withColumnRenamed("source", "site"), F.col("source").eqNullSafe(F.col("site"))
    )
    return (
        common.where(F.col("n") > max_share * F.col("n_pages"))
        .groupBy("source")
        .agg(F.collect_list("line").alias("listed"))
    )


def drop_site_lines(
    docs: DataFrame, max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES, counted: bool = True
) -> DataFrame:
    """``docs`` with boilerplate lines cut from ``text``, and ``n_dropped_lines``.

    Unless ``counted``, that column is left out, and one that ``docs`` has stays as it is.

    ``docs`` needs ``source`` (the site) and ``text``; all columns are returned,
    and ``n_chars``, if there, is set to the new length. A line of a page is cut
    wherever it stands in the text. Blank lines are neither counted nor cut.

    A null text stays null with no dropped lines. Rows without ``source`` count
    as one site. Repeated rows count as pages of their own. An empty table gives
    an empty result.
    """
    # Written first, so that its size is known when the join is planned.
    listed = Staging(docs.sparkSession, "site-lines").save(
        boilerplate_lines(docs.select("source", "text"), max_share, min_pages)
    )
    listed = listed.select(F.col("source").alias("__site"), F.col("listed").alias("__listed"))
    joined = docs.join(listed, F.col("source").eqNullSafe(F.col("__site")), "left")
    kept = F.filter(
        F.split("text", "\n"),
        lambda line: (F.trim(line) == "") | ~F.array_contains("__listed", F.xxhash64(line)),
    )
    cut = joined.withColumn("__kept", F.when(F.col("__listed").isNotNull(), kept))
    text = F.when(F.col("__kept").isNull(), F.col("text")).otherwise(F.array_join("__kept", "\n"))
    dropped = F.when(F.col("__kept").isNull(), 0).otherwise(F.size(F.split("text", "\n")) - F.size("__kept"))
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    names = [c for c in docs.columns if not counted or c != "n_dropped_lines"]
    columns = [new[c].alias(c) if c in new else F.col(f"`{c}`") for c in names]
    return cut.select(*columns, *[dropped.cast("long").alias("n_dropped_lines")] * counted)
