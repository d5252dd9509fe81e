"""The star in key order, and what export deliveries changed."""

import datetime as dt

from starmart import jobs
from starmart.model import EXPORT_NAMES
from starmart.plans import quality
from starmart.plans.clustering import cluster_star_by_key
from starmart.plans.corrections import delivery_corrections


def test_each_key_lies_in_the_range_of_one_file(spark, data_dir, store):
    stored = jobs.read_stored_star(spark, f"{data_dir}/sf0.01")
    report = cluster_star_by_key(stored, store, rows_per_file=700).collect()
    for name, table, key in quality.star_primary_keys(stored, jobs.STORED_STAR):
        files = sorted((r for r in report if r.table_name == name), key=lambda r: r.file_number)
        keys = sorted(r[0] for r in table.select(key).collect())
        assert [r.file_number for r in files] == list(range(1, len(files) + 1))
        assert sum(r.row_count for r in files) == len(keys) and max(r.row_count for r in files) <= 700
        assert (files[0].first_key, files[-1].last_key) == (keys[0], keys[-1])
        assert all(a.last_key < b.first_key for a, b in zip(files, files[1:], strict=False))
        assert store.read(name).exceptAll(table).isEmpty() and table.exceptAll(store.read(name)).isEmpty()


def body(*records, end="\n"):
    """An export file, made up for the test, whose records have an id, a name and a price."""
    lines = [",".join(EXPORT_NAMES)]
    for sale, name, price in records:
        values = {"id": sale, "customer_first_name": name, "sale_total_price": price}
        lines.append(",".join(str(values.get(c, "")) for c in EXPORT_NAMES))
    return end.join(lines) + end


def test_corrections_between_deliveries(spark):
    days = [dt.datetime(2024, 1, d) for d in (1, 2, 3, 4, 5)]
    a, b, c = (1, "Ann", 2.5), (2, "Bo", 10), (3, "Cy", "")
    files = [("x/MOCK_DATA.csv", days[0], body(a, a, a, b)),
             ("x/MOCK_DATA.csv", days[2], body((1, '" Ann "', 2.5), b, c, end="\r\n")),
             ("x/MOCK_DATA.csv", days[3], body(b, a, c)), ("x/MOCK_DATA.csv", days[4], body()),
             ("y/MOCK_DATA.csv", days[1], body()), ("y/notes.csv", days[1], body(a))]
    got = delivery_corrections(spark.createDataFrame(files, "path string, arrived_at timestamp, body string"))
    assert sorted(tuple(r) for r in got.collect() if r.path[0] == "x") == [
        ("x/MOCK_DATA.csv", days[0], None, 4, 0, 0, 17.5),
        ("x/MOCK_DATA.csv", days[2], days[0], 1, 2, 2, -5.0),
        ("x/MOCK_DATA.csv", days[3], days[2], 0, 0, 3, 0.0),
        ("x/MOCK_DATA.csv", days[4], days[3], 0, 3, 0, -12.5)]
    assert [tuple(r)[2:] for r in got.collect() if r.path[0] == "y"] == [(None, 0, 0, 0, 0.0)]
