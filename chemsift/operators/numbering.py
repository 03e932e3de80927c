"""Gap-free positions over a total order, without a single-task window.

``row_number()`` over an unpartitioned window sorts everything in one task.
Here the rows are range-partitioned on the order (plus a unique tie-breaker so
that even one key holding a third of all rows is split across ranges), sorted
within partitions and written once to the checkpoint folder.  Per-partition
counts (one row per partition) give each partition's offset; a row's position
is its partition's offset plus its index inside the partition.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from chemsift import runtime, settings

# Bits of Spark's increasing ids that count within a partition.
_LOCAL_BITS = 33


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def global_positions(df: DataFrame, order: Sequence, out: str = "pos",
                     start=0, partitions: int | None = None, keep_order: bool = True) -> DataFrame:
    """Add ``out`` = start + zero-based position of each row in ``order``.

    ``start`` is an int or a one-row-valued Column expression evaluated on the
    driver beforehand by the caller.  Rows equal in every ``order`` column get
    consecutive positions in an unspecified order.  Every row of ``df`` is kept.
    The rows come in ``order``, unless ``keep_order`` is false; they take less disk then.
    """
    spark = df.sparkSession
    n = partitions or max(df.rdd.getNumPartitions(), runtime.parallelism(spark))
    keyed = df.withColumn("_tie", F.monotonically_increasing_id())
    order_cols = _cols(order) + [F.col("_tie")]
    ranged = keyed.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols).drop("_tie")
    # A row's partition and its place there, in one number.
    placed = ranged.withColumn("_place", F.monotonically_increasing_id())
    fixed = runtime.materialize(placed) if keep_order else runtime.set_aside(placed)
    pid = F.shiftright("_place", _LOCAL_BITS).cast("int").alias("_pid")
    counts = fixed.groupBy(pid).count().collect()
    offsets, running = [], 0
    for row in sorted(counts, key=lambda r: r["_pid"]):
        offsets.append((int(row["_pid"]), running))
        running += int(row["count"])
    offset_df = spark.createDataFrame(offsets, "_pid int, _offset long")
    located = fixed.select("*", pid, F.col("_place").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)).alias("_local"))
    # offset_df has one row per partition: a proven bound for the broadcast.
    out_df = located.join(F.broadcast(offset_df), "_pid").withColumn(
        out, (F.lit(start).cast("bigint") + F.col("_offset") + F.col("_local")).cast("bigint")
    )
    return out_df.drop("_pid", "_local", "_offset", "_place")


def ranks_within(df: DataFrame, group: Sequence[str], order: Sequence, out: str = "rank",
                 max_group_rows: int | None = None) -> DataFrame:
    """Add ``out`` = 1-based row number within each group, in ``order``.

    When the caller knows that no group exceeds ``max_group_rows`` rows and
    that bound is small, a window partitioned by the group does it in one
    shuffle.  Otherwise positions are computed over the whole order
    (group, order) and each group's first position is subtracted, so that a
    single huge group is spread over many tasks.
    """
    group_cols = list(group)
    if max_group_rows is not None and max_group_rows <= settings.MAX_WINDOW_GROUP:
        w = Window.partitionBy(*group_cols).orderBy(*_cols(order))
        return df.withColumn(out, F.row_number().over(w))
    positioned = global_positions(df, [*group_cols, *order], out="_gpos")
    starts = positioned.groupBy(*group_cols).agg(F.min("_gpos").alias("_gstart"))
    n_groups = starts.count()
    if n_groups <= settings.MAX_BROADCAST_ROWS:
        starts = F.broadcast(starts)
    joined = positioned.join(starts, [positioned[g].eqNullSafe(starts[g]) for g in group_cols])
    for g in group_cols:
        joined = joined.drop(starts[g])
    return joined.withColumn(out, (F.col("_gpos") - F.col("_gstart") + 1).cast("int")).drop(
        "_gpos", "_gstart"
    )


def max_int(df: DataFrame, col: str, default: int) -> int:
    """Largest value of a column as a Python int (one small aggregate job)."""
    v = df.agg(F.max(col)).collect()[0][0]
    return default if v is None else int(v)


LONG = T.LongType()
