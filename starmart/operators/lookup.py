"""Surrogate-key lookups: attach a dimension's key to rows by their attribute values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NULL_SAFE = "null_safe"
PLAIN = "plain"
CONCAT = "concat"


def text_key(columns: Sequence[str], prefix: str = "", separator: str = "||") -> Column:
    """Join the columns as text, NULL as '', with ``separator``."""
    return F.concat_ws(separator, *[F.coalesce(F.col(f"{prefix}{c}").cast("string"), F.lit(""))
                                    for c in columns])


def lookup_key(rows: DataFrame, dim: DataFrame, key: str, columns: Sequence[str],
               mode: str = NULL_SAFE, dim_columns: Sequence[str] | None = None,
               broadcast: bool = False) -> DataFrame:
    """Left-join ``dim``'s ``key`` onto ``rows`` by the attribute ``columns``.

    ``null_safe`` matches when every column is equal, NULL equal to NULL; with
    a dimension of distinct tuples each row gets at most one key. ``plain``
    uses ordinary equality, so a NULL on either side never matches. ``concat``
    compares one text key built from ``dim_columns`` (default ``columns``) with
    NULL as '' joined by '||'; a row matching several dimension rows then
    appears once per match. Unmatched rows keep one row with a NULL key.

    Every mode is an equi-join, hashed on the compared values. Its strategy is
    left to the optimizer and adaptive execution, which broadcast the
    dimension only when its measured size is under the session's threshold;
    ``broadcast=True`` forces it for a dimension known to be small.
    """
    columns = list(columns)
    dim_columns = list(dim_columns) if dim_columns is not None else columns
    right = dim.select(F.col(key).alias("_lk_key"),
                       *[F.col(c).alias(f"_lk_{c}") for c in dim_columns])
    if mode == CONCAT:
        right = right.select("_lk_key", text_key(dim_columns, "_lk_").alias("_lk_text"))
        right = F.broadcast(right) if broadcast else right
        joined = rows.join(right, text_key(columns) == F.col("_lk_text"), "left")
        return joined.drop("_lk_text").withColumnRenamed("_lk_key", key)
    if mode == NULL_SAFE:
        cond = [F.col(c).eqNullSafe(F.col(f"_lk_{c}")) for c in columns]
    elif mode == PLAIN:
        cond = [F.col(c) == F.col(f"_lk_{c}") for c in columns]
    else:
        raise ValueError(f"unknown lookup mode: {mode}")
    condition = cond[0]
    for c in cond[1:]:
        condition = condition & c
    right = F.broadcast(right) if broadcast else right
    joined = rows.join(right, condition, "left")
    return joined.drop(*[f"_lk_{c}" for c in dim_columns]).withColumnRenamed("_lk_key", key)
