"""End-to-end loads: export files to the star, the star to marts, and both in one refresh.

Every load writes and checks all of its tables first, as a draft that readers
don't see, and then publishes them in one step; a failure leaves every target as
it was. Counts are taken from the tables as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.model import ALL_DIMENSIONS, BUILT_STAR, COLUMN_TYPES, StarNames
from starmart.plans import marts, quality, star
from starmart.plans.enriched import JoinedSales, Star, enriched_sales
from starmart.plans.staging import clean_feed
from starmart.sources import exports
from starmart.sources.tables import Draft, TableStore


class LoadCheckFailed(RuntimeError):
    """A built table broke a key or conservation rule; nothing was replaced."""


def staging_from_exports(files: DataFrame) -> DataFrame:
    """Cleaned staging rows of the latest version of every export file."""
    exports.require_export_files(files)
    return clean_feed(exports.parse_export_files(files))


def with_declared_types(df: DataFrame, types: dict[str, str] = COLUMN_TYPES) -> DataFrame:
    """Return ``df``, or raise ``TypeError`` where a column isn't of its declared type."""
    wrong = [f"{name} is {found}, not {types.get(name, 'string')}"
             for name, found in df.dtypes if found != types.get(name, "string")]
    if wrong:
        raise TypeError("wrong column types: " + ", ".join(wrong))
    return df


def build_star_tables(staging: DataFrame, draft: Draft) -> dict[str, DataFrame]:
    """Write staging, the six dimensions and then the fact, each sorted by its key."""
    tables = {BUILT_STAR.staging: draft.write(with_declared_types(staging), BUILT_STAR.staging)}
    staging = tables[BUILT_STAR.staging]
    keys = {d.name: d.key for d in ALL_DIMENSIONS}
    for name, df in star.build_dimensions(staging).items():
        tables[name] = draft.write(with_declared_types(df), name, sort_by=[keys[name]])
    fact = star.fact_sales(staging, tables[BUILT_STAR.stores], tables[BUILT_STAR.suppliers])
    tables[BUILT_STAR.fact] = draft.write(with_declared_types(fact), BUILT_STAR.fact,
                                          sort_by=["sale_key"])
    return tables


def validate_star(s: Star, names: StarNames = BUILT_STAR, staging: DataFrame | None = None
                  ) -> None:
    """Raise :class:`LoadCheckFailed` on a NULL or repeated primary key, an orphan
    foreign key, or (given staging) a fact whose row count differs from staging's."""
    pk = quality.check_primary_keys(s, names).where(~F.col("passed")).select(
        F.concat(F.lit("primary key of "), F.col("table_name")).alias("problem"))
    fk = quality.check_foreign_keys(s, names).where(~F.col("passed")).select(
        F.concat(F.lit("foreign key "), F.col("fk_column")).alias("problem"))
    # One action runs every key check; at most one row per failed check returns.
    problems = sorted(r.problem for r in pk.unionByName(fk).collect())
    if staging is not None:
        counts = quality.row_counts({"staging": staging, "fact": s.fact}).collect()
        by_name = {r.table_name: r.row_count for r in counts}
        if by_name["staging"] != by_name["fact"]:
            problems.append("fact and staging row counts differ")
    if problems:
        raise LoadCheckFailed("load check failed: " + ", ".join(problems))


def load_star(staging: DataFrame, store: TableStore) -> dict[str, DataFrame]:
    """Staging rows to the stored star: check keys, then replace the eight tables."""
    draft = store.draft()
    tables = build_star_tables(staging, draft)
    validate_star(Star.from_tables(tables))
    draft.publish()
    return tables


def build_mart_tables(s: Star, draft: Draft) -> dict[str, DataFrame]:
    """Join the star once, keep the columns the marts need for this run, and write the six marts
    from them, each sorted by its key."""
    joined = draft.scratch(enriched_sales(s).select(*marts.MART_INPUTS), "mart_inputs")
    tables = {name: draft.write(with_declared_types(df, marts.MART_TYPES), name,
                                sort_by=marts.MART_KEYS[name])
              for name, df in marts.build_marts(JoinedSales(joined)).items()}
    validate_marts(tables)
    return tables


def validate_marts(tables: dict[str, DataFrame]) -> None:
    """Raise :class:`LoadCheckFailed` where a mart repeats a key."""
    failed = quality.check_marts(tables).where("repeated_keys > 0").select("mart_name").collect()
    if failed:
        raise LoadCheckFailed("repeated keys in marts: " + ", ".join(r.mart_name for r in failed))


def load_marts(s: Star, store: TableStore) -> dict[str, DataFrame]:
    """The six marts from a stored star, replacing the mart tables."""
    draft = store.draft()
    tables = build_mart_tables(s, draft)
    draft.publish()
    return tables


def refresh_all(files: DataFrame, store: TableStore) -> dict[str, DataFrame]:
    """Export files to staging, star and marts; everything checked before any target
    is replaced."""
    draft = store.draft()
    tables = build_star_tables(staging_from_exports(files), draft)
    built = Star.from_tables(tables)
    validate_star(built, staging=tables[BUILT_STAR.staging])
    tables |= build_mart_tables(built, draft)
    draft.publish()
    return tables
