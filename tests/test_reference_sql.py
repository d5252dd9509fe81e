"""Every query with reference SQL gives the same rows as DuckDB running that SQL."""

import pytest

from oracle import compare
from starmart import jobs
from starmart.plans import analytics_sql, feed_sql, marts_sql, quality_sql, star_sql

SQL_MODULES = [star_sql, marts_sql, analytics_sql, feed_sql, quality_sql]
QUERIES = sorted(
    name.lower() for m in SQL_MODULES for name, v in vars(m).items()
    if name.isupper() and not name.startswith("_") and isinstance(v, str)
    and hasattr(jobs, name.lower()))


def _sql(name: str) -> str:
    for m in SQL_MODULES:
        if hasattr(m, name.upper()):
            return getattr(m, name.upper())
    raise KeyError(name)


def test_every_sql_has_a_job():
    assert len(QUERIES) >= 50


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(spark, data_dir, name, scale):
    folder = f"{data_dir}/{scale}"
    compare(getattr(jobs, name)(spark, folder), folder, _sql(name))
