"""The stream of export deliveries against plain Python counts over the same files."""

import csv
import datetime as dt
import io
from collections import defaultdict

import pytest

from starmart.sources.tables import read_table
from starmart.streaming import exports as stream


@pytest.fixture
def deliveries(spark, data_dir):
    rows = read_table(spark, f"{data_dir}/sf0.001", "feed_files").collect()
    return sorted(rows, key=lambda r: r.arrived_at)


def records(body):
    return [r for r in csv.reader(io.StringIO(body, newline="")) if r][1:]


def windows(rows):
    days = defaultdict(list)
    for r in rows:
        name = r.path.rsplit("/", 1)[-1]
        if "MOCK_DATA" in name and name.endswith(".csv"):
            days[r.arrived_at.replace(hour=0, minute=0, second=0, microsecond=0)].append(r)
    return {day: (day + dt.timedelta(days=1), len(found), len({r.path for r in found}),
                  sum(len(records(r.body)) for r in found)) for day, found in days.items()}


def test_windows_grow_while_files_arrive(spark, deliveries, tmp_path):
    source, sink = str(tmp_path / "source"), str(tmp_path / "sink")
    half = len(deliveries) // 2
    for part in (slice(half), slice(half, None)):
        spark.createDataFrame(deliveries[part], stream.DELIVERY_SCHEMA).coalesce(1).write.mode(
            "append").parquet(source)
        stream.run_export_stream(spark, source, sink).awaitTermination()
        got = {r.window_start: tuple(r)[1:] for r in stream.arrival_windows(spark, sink).collect()}
        assert got == windows(deliveries[:part.stop])


def test_late_and_daily_figures_equal_plain_counts(spark, deliveries, tmp_path):
    source, sink = str(tmp_path / "source"), str(tmp_path / "sink")
    spark.createDataFrame(deliveries, stream.DELIVERY_SCHEMA).repartition(3).write.parquet(source)
    stream.run_export_stream(spark, source, sink).awaitTermination()

    def sale_day(record):
        try:
            return dt.datetime.strptime(record[19].strip(" "), "%m/%d/%Y").date()
        except (ValueError, IndexError):
            return None

    matching = [r for r in deliveries if "MOCK_DATA" in r.path.rsplit("/", 1)[-1] and r.path.endswith(".csv")]
    late, lines = {}, defaultdict(int)
    for r in matching:
        days = [sale_day(x) for x in records(r.body)]
        late[r.path, r.arrived_at] = (len(days), sum(
            d is not None and (r.arrived_at.date() - d).days > 60 for d in days))
    for r in {r.path: r for r in matching}.values():
        for x in records(r.body):
            lines[sale_day(x)] += 1
    got = stream.late_export_report(spark, sink).collect()
    assert {(r.path, r.arrived_at): (r.records, r.late_records) for r in got} == late
    assert {r.sale_date: r.sale_lines for r in stream.daily_revenue(spark, sink).collect()} == lines
