"""Removal of boilerplate lines that many sites share.

Every line hash gets a HyperLogLog sketch of the sites it stands on. Sketches
merge by aggregation, so a line found in most documents costs each task one
sketch. Lines whose estimate is near the threshold are counted exactly. A second
count takes the copies of a page as one site. All work is done by built-in
DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Estimates within this share of the threshold are settled by an exact count; it is
#: over six standard errors of a sketch of 2**12 registers.
MARGIN = 0.1
LINE = ["_line", "_check"]
ROW = ["_row", "_row_check", "_size"]


def _has_word(line: Column) -> Column:
    return line.rlike("[^ \\t\\n\\x0B\\f\\r]")


def _lines(docs: DataFrame, site: str) -> DataFrame:
    """One row for each line with a word: its place, hash and size, its document, and the site."""
    line = F.col("line")
    return docs.select(
        F.coalesce(F.col(site).cast("string"), F.lit("")).alias("_site"), *_row_keys(),
        F.posexplode(F.split("text", "\n", -1)).alias("_place", "line"),
    ).where(_has_word(line)).select(
        "_site", *ROW, "_place", F.xxhash64(line).alias("_line"),
        F.octet_length(line).alias("_check"))


def _row_keys() -> list[Column]:
    return [F.xxhash64("doc_id", "text").alias("_row"), F.hash("doc_id").alias("_row_check"),
            F.octet_length("text").alias("_size")]


def _widespread(lines: DataFrame, min_sites: int) -> DataFrame:
    """The hashes and sizes of the lines that stand on at least ``min_sites`` distinct sites."""
    low, high = min_sites * (1 - MARGIN), min_sites * (1 + MARGIN)
    spread = (lines.groupBy(*LINE)
              .agg(F.hll_sketch_estimate(F.hll_sketch_agg("_site", 12)).alias("_sites"))
              .where(F.col("_sites") >= F.lit(low)))
    near = spread.where(F.col("_sites") <= F.lit(high)).select(*LINE)
    exact = (lines.join(near, LINE, "left_semi").groupBy(*LINE)
             .agg(F.count_distinct("_site").alias("_sites")).where(F.col("_sites") >= min_sites))
    return spread.where(F.col("_sites") > F.lit(high)).select(*LINE).union(exact.select(*LINE))


def shared_lines(docs: DataFrame, site: str = "source", min_sites: int = 10,
                 copied: float = 0.9) -> DataFrame:
    """The hashes and sizes of the boilerplate lines: those on at least ``min_sites`` distinct sites.

    Copies of a page, edited or not, would make the page's content look like
    boilerplate. So documents with over ``copied`` of their bytes in such lines
    count as one site, whatever theirs, if their longest such line is the same.
    """
    lines = _lines(docs, site)
    pages = (lines.join(_widespread(lines, min_sites), LINE).groupBy("_site", *ROW)
             .agg(F.collect_set(F.struct("_place", *LINE)).alias("_lines")))
    size = F.aggregate("_lines", F.lit(0), lambda total, x: total + x["_check"])
    longest = F.array_max(F.transform("_lines", lambda x: F.struct(x["_check"], x["_line"])))
    counted = pages.select(F.when(size <= F.col("_size") * copied, F.concat(F.lit("site "), "_site"))
                           .otherwise(F.concat(F.lit("page "), longest["_line"])).alias("_site"),
                           F.inline("_lines"))
    return _widespread(counted, min_sites)


def drop_shared_lines(docs: DataFrame, site: str = "source", min_sites: int = 10,
                      copied: float = 0.9) -> DataFrame:
    """Remove the lines that :func:`shared_lines` finds from every text, however much is left.

    Only a document without any other line stays whole, for document
    deduplication to judge. Every row and column of ``docs`` is returned. NULL
    texts stay NULL, lines without a word stay, documents without a site count
    as one site, and repeated rows are treated alike.
    """
    hits = (_lines(docs, site).join(shared_lines(docs, site, min_sites, copied), LINE)
            .groupBy(*ROW).agg(F.collect_set("_line").alias("_shared")))
    kept = F.array_join(F.filter(F.split("_doc.text", "\n", -1), lambda x: ~(
        F.array_contains("_shared", F.xxhash64(x)) & _has_word(x))), "\n")
    text = F.when(_has_word(F.col("_kept")), F.col("_kept")).otherwise(F.col("_doc.text"))
    return (docs.select(F.struct("*").alias("_doc"), *_row_keys()).join(hits, ROW, "left")
            .withColumn("_kept", F.when(F.col("_shared").isNotNull(), kept))
            .select(*[text.alias(c) if c == "text" else F.col(f"_doc.`{c}`") for c in docs.columns]))


def line_dedup_report(docs: DataFrame, site: str = "source", min_sites: int = 10,
                      copied: float = 0.9) -> DataFrame:
    """What :func:`drop_shared_lines` leaves of each document.

    Returns ``doc_id``, ``n_lines`` and ``n_removed`` (lines with a word,
    before and removed), and the remaining ``text``.
    """
    def count(text: str) -> Column:
        lines = F.filter(F.split(text, "\n", -1), _has_word)
        return F.when(F.col(text).isNull(), F.lit(0)).otherwise(F.size(lines)).cast("long")

    before = docs.select("doc_id", "text", F.col(site).alias("_site"), count("text").alias("n_lines"))
    after = drop_shared_lines(before, "_site", min_sites, copied)
    return after.select("doc_id", "n_lines", (F.col("n_lines") - count("text")).alias("n_removed"),
                        "text")
