"""Dense numbering and ranks in a global order, computed in parallel.

A window with an ORDER BY and no PARTITION BY moves every row into a single
task. Instead, rows are range-partitioned on the order columns and sorted
within each partition; each row's position inside its partition comes from
``monotonically_increasing_id`` (whose low 33 bits count rows within the
partition), and each partition's starting offset from the partition sizes,
a table with one row per partition that is safe to broadcast.

Range bounds are sampled, so the range-partitioned rows are checkpointed to
the session's reliable checkpoint folder once: the sizes and the positions are
then read from the same materialised partitions, and a lost executor only
re-reads checkpoint files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import checkpoint_dir

_PART = "_seq_part"
_POS = "_seq_pos"
_TIE = "_seq_tie"


def _sort_columns(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]


def sequence_number(df: DataFrame, order: Sequence[str | Column], name: str,
                    start: int = 1, num_partitions: int | None = None,
                    distinct_order: bool = False) -> DataFrame:
    """Add ``name`` numbering rows ``start, start+1, ...`` with no gaps in ``order``.

    Plain column names sort ascending with NULLs first; pass sort expressions
    such as ``F.col("x").desc_nulls_last()`` for other orders. Rows that tie on
    every order column get consecutive numbers in an arbitrary order, so the
    order should be total unless tied rows are interchangeable. Pass
    ``distinct_order=True`` when no two rows can tie (for example distinct
    tuples ordered by all their columns) to skip the tie-breaking id.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    # A unique id breaks ties, so rows equal on every order column (repeated
    # rows, possibly a large share of the table) still spread over the ranges.
    sort = _sort_columns(order) + [F.col(_TIE).asc()]
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    part_id = F.spark_partition_id().cast("long")
    tie = F.lit(0).cast("long") if distinct_order else F.monotonically_increasing_id()
    ranged = (
        df.withColumn(_TIE, tie)
        .repartitionByRange(n, *sort)
        .sortWithinPartitions(*sort)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id() - F.shiftleft(part_id, 33))
        .checkpoint(eager=True)
    )
    sizes = ranged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_seq_rows"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        _PART, F.coalesce(F.sum("_seq_rows").over(before), F.lit(0)).alias("_seq_offset"))
    return (
        ranged.join(F.broadcast(offsets), _PART)
        .withColumn(name, (F.col("_seq_offset") + F.col(_POS) + F.lit(start)).cast("long"))
        .drop(_PART, _POS, _TIE, "_seq_offset")
    )


def _sliced(df: DataFrame, sort: list[Column], num_partitions: int | None,
            slices: Column | None) -> DataFrame:
    """Rows tagged with the slice of the order they lie in, which one task can hold."""
    if slices is not None:
        return df.withColumn(_PART, slices)
    return _ranged(df, sort, num_partitions)


def _ranged(df: DataFrame, sort: list[Column], num_partitions: int | None) -> DataFrame:
    """Rows range-partitioned and sorted on ``sort``, tagged with their partition,
    and checkpointed so that every later read sees the same partitions.

    A unique id extends the range key, so rows equal on ``sort`` may still be
    split between partitions instead of filling one task.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged_on = list(sort) + [F.col(_TIE).asc()]
    return (df.withColumn(_TIE, F.monotonically_increasing_id())
            .repartitionByRange(n, *ranged_on).sortWithinPartitions(*ranged_on)
            .withColumn(_PART, F.spark_partition_id())
            .drop(_TIE)
            .checkpoint(eager=True))


def _null_safe_join(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> DataFrame:
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in columns else F.col(c)
                             for c in right.columns])
    cond = None
    for c in columns:
        part = left[c].eqNullSafe(renamed[f"_r_{c}"])
        cond = part if cond is None else cond & part
    return left.join(renamed, cond, "left").drop(*[f"_r_{c}" for c in columns])


def running_totals(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                   values: dict[str, Column], num_partitions: int | None = None,
                   slices: Column | None = None) -> DataFrame:
    """Add, for each ``name: value``, the running sum of ``value`` within ``group``
    over rows up to and including the current one in ``order``.

    The order must be total within a group. Rows are range-partitioned on the
    group and the order, so one group may span many partitions and no task
    holds more than its share of rows. Each partition sums its rows with a
    window confined to the partition; the totals of earlier partitions of the
    same group (a table of at most one row per partition and group) are added
    as offsets.

    ``slices`` may name a value that never falls within a group in ``order``, such
    as the first column of the order, and of which one task can hold a group's
    rows. It takes the partitions' place, which saves a shuffle and a checkpoint.
    """
    group = list(group)
    sort = [F.col(g).asc_nulls_first() for g in group] + list(order)
    tagged = df.withColumns({f"_rt_{k}": v for k, v in values.items()})
    ranged = _sliced(tagged, sort, num_partitions, slices)
    inside = Window.partitionBy(_PART, *group).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    running = ranged.withColumns(
        {f"_rs_{k}": F.sum(f"_rt_{k}").over(inside) for k in values})
    totals = ranged.groupBy(_PART, *group).agg(
        *[F.sum(f"_rt_{k}").alias(f"_tot_{k}") for k in values])
    earlier = (Window.partitionBy(*group).orderBy(_PART)
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(_PART, *group, *[
        F.coalesce(F.sum(f"_tot_{k}").over(earlier), F.lit(0)).alias(f"_off_{k}")
        for k in values])
    joined = _null_safe_join(running, offsets, [_PART, *group])
    return joined.withColumns(
        {k: F.col(f"_rs_{k}") + F.col(f"_off_{k}") for k in values}
    ).drop(_PART, *[f"_{p}_{k}" for k in values for p in ("rt", "rs", "off")])


def previous_row(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                 columns: Sequence[str], prefix: str = "prev_",
                 num_partitions: int | None = None, slices: Column | None = None) -> DataFrame:
    """Add ``{prefix}{c}`` holding the previous row's ``c`` within ``group`` in ``order``,
    and ``{prefix}exists`` telling whether there is a previous row.

    As in :func:`running_totals`, rows are range-partitioned so that a large
    group spans several tasks. Inside a partition the value comes from ``lag``;
    for the first row of a group in a partition it comes from the last row of
    the same group in the partition before, found in a table of one row per
    partition and group. ``slices`` are as in :func:`running_totals`.
    """
    group, columns = list(group), list(columns)
    sort = [F.col(g).asc_nulls_first() for g in group] + list(order)
    ordered_struct = F.struct(*[F.col(c) for c in columns])
    ranged = _sliced(df.withColumn("_pr_row", ordered_struct), sort, num_partitions, slices)
    inside = Window.partitionBy(_PART, *group).orderBy(*order)
    lagged = ranged.withColumns({
        "_pr_prev": F.lag("_pr_row").over(inside),
        "_pr_first": F.row_number().over(inside) == 1,
        "_pr_is_last": F.lead(F.lit(1)).over(inside).isNull(),
    })
    last_rows = (lagged.where(F.col("_pr_is_last"))
                 .select(_PART, *group, F.col("_pr_row").alias("_pr_last")))
    before = Window.partitionBy(*group).orderBy(_PART)
    carried = last_rows.select(_PART, *group,
                               F.lag("_pr_last").over(before).alias("_pr_carry"))
    joined = _null_safe_join(lagged, carried, [_PART, *group])
    prev = F.when(F.col("_pr_first"), F.col("_pr_carry")).otherwise(F.col("_pr_prev"))
    return joined.withColumn("_pr_p", prev).withColumns(
        {f"{prefix}{c}": F.col(f"_pr_p.{c}") for c in columns}
    ).withColumn(f"{prefix}exists", F.col("_pr_p").isNotNull()).drop(
        _PART, "_pr_row", "_pr_prev", "_pr_first", "_pr_is_last", "_pr_carry", "_pr_p")
