"""Values at the edges: long fields, odd line ends, numbers out of range, rounding, UTC days."""

import datetime as dt

from pyspark.sql import functions as F

from starmart.functions.measures import exact_ratio_2dp
from starmart.model import EXPORT_NAMES
from starmart.sources import exports
from starmart.streaming import exports as stream

HEADER = ",".join(EXPORT_NAMES)


def _record(**values):
    return ",".join('"' + str(values.get(n, "")) + '"' for n in EXPORT_NAMES)


def _file(*records, name="a/MOCK_DATA.csv", day=1):
    return (name, dt.datetime(2024, 5, day, 23, 30), "\n".join([HEADER, *records]) + "\n")


def _files(spark, *rows):
    return spark.createDataFrame(rows, "path string, arrived_at timestamp, body string")


def test_fields_of_any_length_and_lone_returns(spark):
    plain = _record(id=2).replace('"2"', "2").replace('""', "", 1).replace('""', "x\ry", 1)
    files = _files(spark, _file(_record(id=1, product_description="d" * 200_000), plain))
    rows = {r["id"]: r for r in exports.parse_export_files(files).collect()}
    assert set(rows) == {1, 2}
    assert len(rows[1]["product_description"]) == 200_000
    assert "x\ry" in rows[2].asDict().values()


def test_numbers_that_do_not_fit_are_null_and_quarantined(spark):
    bad = [_record(id=1, sale_quantity="99999999999"), _record(id=2, sale_quantity="1\n"),
           _record(id=3, sale_quantity="7")]
    files = _files(spark, _file(*bad))
    rows = {r["id"]: r["sale_quantity"] for r in exports.parse_export_files(files).collect()}
    assert rows == {1: None, 2: None, 3: 7}
    records = exports.export_records(exports.latest_export_versions(files))
    found = exports.malformed_records(records).collect()
    assert sorted((r["record_number"], r["reason"]) for r in found) == [
        (1, "bad_number"), (2, "bad_number")]


def test_quotients_are_rounded_once(spark):
    cases = [("100.00", "20001", 0.0), ("0.01", "200.01", 0.0), ("1.00", "200.00", 0.01),
             ("-1.00", "200.00", -0.01), ("2.00", "3", 0.67), ("0", "5", 0.0)]
    df = spark.createDataFrame(cases, "a string, b string, expected double").select(
        "expected", exact_ratio_2dp(F.col("a").cast("decimal(38,2)"),
                                    F.col("b").cast("decimal(38,2)")).alias("got"))
    assert all(r["expected"] == r["got"] for r in df.collect())


def test_stream_keeps_versions_of_a_path_apart_and_counts_utc_days(spark, tmp_path):
    first = _file(*[_record(id=i, sale_date="5/1/2024") for i in range(5)])
    later = _file(_record(id=9, sale_date="1/1/2020"), day=2)
    _files(spark, first, later).coalesce(1).write.parquet(str(tmp_path / "in"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        stream.run_export_stream(spark, str(tmp_path / "in"), str(tmp_path / "out")).awaitTermination()
        assert [r["id"] if "id" in r else r[0] for r in
                stream.ingested_rows(spark, str(tmp_path / "out")).collect()] == [9]
        starts = stream.arrival_windows(spark, str(tmp_path / "out")).select(
            F.unix_seconds("window_start").alias("s"), "records").collect()
        assert all(r["s"] % 86400 == 0 for r in starts)
        assert sorted(r["records"] for r in starts) == [1, 5]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
