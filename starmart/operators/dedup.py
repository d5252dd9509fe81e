"""Deduplication: exact repeated rows, and one surviving whole row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Each distinct row once; NULL equals NULL and strings compare exactly.

    ``distinct`` is a hash aggregate with a map-side partial step, so a value
    repeated many times collapses before the shuffle.
    """
    if columns is not None:
        df = df.select(*columns)
    return df.distinct()


def first_row_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[str],
                      columns: Sequence[str] | None = None) -> DataFrame:
    """Keep, for each non-NULL key, the whole row first in ascending ``order``.

    Ordering is ascending with NULLs first and strings by code point. The
    survivor is picked by ``min`` over a struct of the order columns and the
    kept columns, an aggregate with a partial map-side step: a key holding a
    large share of the rows is reduced within each input partition before
    anything is shuffled, and no key's rows are ever gathered in one task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    columns = list(columns) if columns is not None else [c for c in df.columns if c not in keys]
    order = list(order)
    carried = [c for c in columns if c not in order and c not in keys]
    names = [f"o{i}" for i in range(len(order))] + [f"c{i}" for i in range(len(carried))]
    packed = F.struct(*[F.col(c).alias(n) for c, n in zip(order + carried, names)])
    has_key = F.col(keys[0]).isNotNull()
    for k in keys[1:]:
        has_key = has_key & F.col(k).isNotNull()
    survivor = df.where(has_key).groupBy(*keys).agg(F.min(packed).alias("_survivor"))
    lookup = dict(zip(order + carried, names))
    return survivor.select(
        *keys, *[F.col(f"_survivor.{lookup[c]}").alias(c) for c in columns])
