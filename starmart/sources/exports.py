"""Sales export files: discovery, CSV records and typed 50-column rows.

Exports arrive either as files in a folder tree or as a table of deliveries
(``path``, ``arrived_at``, ``body`` holding the whole file text). A file is a
header row and then one record per sale line: comma separated, ``"``-quoted
with ``""`` for a quote, quoted fields may hold commas and line breaks, LF or
CRLF line ends.

Splitting a file body into records is the one step Spark's column functions
cannot do, because record ends depend on quoting across lines. It is done by
the small Python table function :class:`ExportRecords`, which yields each
record's raw fields; field checks and typing then run as Spark expressions.
A file is the unit of work, as it is for Spark's own multi-line CSV reader.
"""

from __future__ import annotations

import csv
import io
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import udtf

from starmart.functions.cleaning import parse_export_number, valid_number_literal
from starmart.model import EXPORT_COLUMNS, EXPORT_NAMES, NUMERIC_EXPORT_COLUMNS

EXPORT_FILE_MARKER = "MOCK_DATA"
EXPORT_FILE_SUFFIX = ".csv"
EXPORT_FIELD_COUNT = len(EXPORT_COLUMNS)

#: A carriage return that isn't part of a line end.
LONE_RETURN = re.compile(r"\r(?!\n)")


@udtf(returnType="record_number int, field_count int, fields array<string>", useArrow=True)
class ExportRecords:
    """Split one export file's text into records after the header.

    Records are numbered 1, 2, ... in file order; a quoted field spanning
    lines still makes one record. Blank lines are not records. Only LF and CRLF
    end records; a carriage return alone is part of its field. Fields may be of
    any length.
    """

    def eval(self, body: str | None):
        if body is None:
            return
        csv.field_size_limit(max(131_072, len(body)))
        # The reader would end a record at a lone carriage return, so an unused character stands in.
        stand_in = next(c for c in map(chr, range(0xE000, 0xF900)) if c not in body)
        reader = csv.reader(io.StringIO(LONE_RETURN.sub(stand_in, body), newline=""))
        if next(reader, None) is None:
            return
        number = 0
        for fields in reader:
            if not fields:
                continue
            number += 1
            yield number, len(fields), [f.replace(stand_in, "\r") for f in fields]


def file_name(path: Column | str) -> Column:
    """Last segment of a '/'-separated path."""
    path = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(path, r"([^/]*)$", 1)


def is_export_path(path: Column | str) -> Column:
    """True for export files: the name contains MOCK_DATA and ends in .csv (case-sensitive)."""
    name = file_name(path)
    return name.contains(EXPORT_FILE_MARKER) & name.endswith(EXPORT_FILE_SUFFIX)


def export_deliveries(files: DataFrame) -> DataFrame:
    """Deliveries of export files only; other files are ignored."""
    return files.where(is_export_path("path"))


def discover_export_files(files: DataFrame) -> DataFrame:
    """One row per export path: latest arrival, number of deliveries, distinct bodies.

    Bodies are compared by their SHA-256 digest, so only digests are shuffled.
    """
    return (
        export_deliveries(files)
        .groupBy("path")
        .agg(F.max("arrived_at").alias("latest_arrived_at"),
             F.count(F.lit(1)).alias("deliveries"),
             F.count_distinct(F.sha2("body", 256)).alias("distinct_bodies"))
    )


def require_export_files(files: DataFrame) -> None:
    """Fail when no delivered file is an export file."""
    if export_deliveries(files).select("path").isEmpty():
        raise FileNotFoundError("no export file matches *MOCK_DATA*.csv")


def latest_export_versions(files: DataFrame) -> DataFrame:
    """The latest delivery of each export path: ``path``, ``arrived_at``, ``body``.

    ``max_by`` keeps one body per path per input partition before the shuffle.
    """
    return (
        export_deliveries(files)
        .groupBy("path")
        .agg(F.max("arrived_at").alias("arrived_at"),
             F.max_by("body", "arrived_at").alias("body"))
    )


def export_records(files: DataFrame) -> DataFrame:
    """One row per record of each file: the file's other columns, ``record_number``,
    ``field_count`` and the raw ``fields``; the body itself is dropped."""
    return files.lateralJoin(ExportRecords(F.col("body").outer())).drop("body")


def _field(i: int) -> Column:
    raw = F.try_element_at(F.col("fields"), F.lit(i + 1))
    return F.nullif(raw, F.lit(""))


def typed_export_columns(raw: dict[str, Column] | None = None) -> list[Column]:
    """The 50 export columns typed from raw text columns.

    Empty text is NULL; a numeric field that is not a valid literal of its type
    (decimal point in an integer, letters, surrounding spaces) or out of range
    is NULL; strings keep their spaces and case.
    """
    out = []
    for i, (name, data_type) in enumerate(EXPORT_COLUMNS):
        value = raw[name] if raw is not None else _field(i)
        if not isinstance(data_type, T.StringType):
            value = parse_export_number(value, data_type)
        out.append(value.alias(name))
    return out


def parse_export_records(records: DataFrame) -> DataFrame:
    """Typed 50-column rows from :func:`export_records`, with ``source_path``.

    Fields bind by position; missing trailing fields are NULL and fields after
    the 50th are dropped.
    """
    return records.select(*typed_export_columns(), F.col("path").alias("source_path"))


def parse_export_files(files: DataFrame) -> DataFrame:
    """Typed rows of the latest version of every export file."""
    return parse_export_records(export_records(latest_export_versions(files)))


def malformed_records(records: DataFrame) -> DataFrame:
    """Records whose shape or numbers break the fixed schema.

    ``field_count`` when a record does not have exactly 50 fields; otherwise
    ``bad_number`` when a numeric field is non-empty and not a valid literal
    of its column's type (surrounding spaces included).
    """
    checks = []
    for i, (name, data_type) in enumerate(EXPORT_COLUMNS):
        if name not in NUMERIC_EXPORT_COLUMNS:
            continue
        raw = F.try_element_at(F.col("fields"), F.lit(i + 1))
        checks.append((raw != F.lit("")) & ~valid_number_literal(raw, data_type))
    bad_number = F.coalesce(F.greatest(*checks), F.lit(False))
    reason = (F.when(F.col("field_count") != EXPORT_FIELD_COUNT, F.lit("field_count"))
              .when(bad_number, F.lit("bad_number")))
    return (
        records.select(F.col("path").alias("source_path"), "record_number", "field_count",
                       reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


# Reading export files from a folder tree with Spark's CSV reader.
_RAW_SCHEMA = T.StructType([T.StructField(n, T.StringType(), True) for n in EXPORT_NAMES])


def read_export_folder(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of every export file under ``root``, at any depth, with ``source_path``.

    Files are found by name (``*MOCK_DATA*.csv``); a folder without any raises
    ``FileNotFoundError``. The reader binds fields by position to 50 text
    columns (multi-line quoted fields, ``""`` escapes, header skipped per
    file); typing is the same as for delivered bodies. Multi-line CSV cannot
    be split inside a file, so parallelism comes from the number of files.
    """
    raw = (
        spark.read.schema(_RAW_SCHEMA)
        .option("header", True).option("multiLine", True)
        .option("quote", '"').option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", f"*{EXPORT_FILE_MARKER}*{EXPORT_FILE_SUFFIX}")
        .csv(root)
    )
    if not raw.inputFiles():
        raise FileNotFoundError(f"no export file matches *MOCK_DATA*.csv under {root}")
    cols = {n: F.nullif(F.col(n), F.lit("")) for n in EXPORT_NAMES}
    return raw.select(*typed_export_columns(cols),
                      F.col("_metadata.file_path").alias("source_path"))


def export_folder_files(spark: SparkSession, root: str) -> DataFrame:
    """Every export file under ``root``, at any depth, as a delivery with its whole text."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .option("pathGlobFilter", f"*{EXPORT_FILE_MARKER}*{EXPORT_FILE_SUFFIX}").load(root))
    return files.select("path", F.col("modificationTime").alias("arrived_at"),
                        F.col("content").cast("string").alias("body"))


def write_export_folder(rows: DataFrame, path: str) -> None:
    """Write rows in the export layout (header, 50 columns, quoted as needed).

    Leading and trailing spaces are kept, so a round trip preserves raw text.
    """
    (rows.select(*[F.col(n).cast("string").alias(n) for n in EXPORT_NAMES])
     .write.mode("overwrite")
     .option("header", True).option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))
