"""Export files: discovery, parsing and quarantine against a plain Python CSV reader."""

import csv
import io

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.model import EXPORT_COLUMNS
from starmart.sources import exports
from starmart.sources.tables import read_table


def _is_export(path):
    name = path.rsplit("/", 1)[-1]
    return "MOCK_DATA" in name and name.endswith(".csv")


def _latest(files):
    latest = {}
    for r in files:
        if _is_export(r.path) and (r.path not in latest or r.arrived_at > latest[r.path][0]):
            latest[r.path] = (r.arrived_at, r.body)
    return latest


def _typed(text, kind):
    if text == "":
        return None
    if kind == "string":
        return text
    try:
        if kind in ("bigint", "int"):
            if not text.lstrip("+-").isdigit() or text.strip() != text:
                return None
            value = int(text)
            limit = 2 ** 63 if kind == "bigint" else 2 ** 31
            return value if -limit <= value < limit else None
        if text.strip() != text or text.lower() in ("nan", "inf", "-inf", "infinity"):
            return None
        return float(text)
    except ValueError:
        return None


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_parse_matches_python_csv(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    latest = _latest(read_table(spark, folder, "feed_files").collect())
    want = []
    for path, (_, body) in latest.items():
        records = list(csv.reader(io.StringIO(body, newline="")))[1:]
        for fields in records:
            if not fields:
                continue
            row = [_typed(fields[i] if i < len(fields) else "", t.simpleString())
                   for i, (_, t) in enumerate(EXPORT_COLUMNS)]
            want.append(tuple(row) + (path,))
    got = [tuple(r) for r in jobs.parse_export_files(spark, folder).collect()]

    def key(row):
        return tuple((v is None, str(v)) for v in row)
    assert sorted(got, key=key) == sorted(want, key=key)


def test_discovery_matches_names_only(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    files = read_table(spark, folder, "feed_files")
    got = {r.path: (r.deliveries, r.distinct_bodies)
           for r in jobs.discover_export_files(spark, folder).collect()}
    want = {}
    for r in files.collect():
        if _is_export(r.path):
            n, bodies = want.get(r.path, (0, set()))
            want[r.path] = (n + 1, bodies | {r.body})
    assert got == {p: (n, len(b)) for p, (n, b) in want.items()}
    with pytest.raises(FileNotFoundError):
        exports.require_export_files(files.where(~exports.is_export_path("path")))


def test_quarantine_reasons(spark, store):
    # Made-up export file for the test: a good record, a short record, a record
    # with a space-padded quantity and a decimal point in an integer column.
    header = ",".join(n for n, _ in EXPORT_COLUMNS)
    good = ["1"] + [""] * 49
    short = ["2", "x"]
    padded = ["3"] + [""] * 49
    padded[23] = " 4"
    dotted = ["4.0"] + [""] * 49
    body = "\r\n".join([header] + [",".join(r) for r in (good, short, padded, dotted)]) + "\r\n"
    files = spark.createDataFrame([("in/MOCK_DATA_1.csv", body)], "path string, body string") \
        .withColumn("arrived_at", F.current_timestamp())
    bad = exports.malformed_records(exports.export_records(files))
    assert sorted((r.record_number, r.field_count, r.reason) for r in bad.collect()) == [
        (2, 2, "field_count"), (3, 50, "bad_number"), (4, 50, "bad_number")]


def test_export_folder_round_trip(spark, data_dir, tmp_path):
    feed = read_table(spark, f"{data_dir}/sf0.001", "pet_sale_feed")
    target = str(tmp_path / "exports" / "MOCK_DATA_batch")
    exports.write_export_folder(feed, target)
    # The writer names its files part-*.csv; give them export names.
    import os
    for i, name in enumerate(sorted(os.listdir(target))):
        if name.endswith(".csv"):
            os.rename(os.path.join(target, name), os.path.join(target, f"MOCK_DATA_{i}.csv"))
    back = exports.read_export_folder(spark, str(tmp_path / "exports")).drop("source_path")
    expected = feed.select(*[F.nullif(F.col(c), F.lit("")).alias(c) if t.simpleString() ==
                             "string" else F.col(c) for c, t in EXPORT_COLUMNS])
    assert back.exceptAll(expected).count() == 0
    assert expected.exceptAll(back).count() == 0
