"""The compound table: one Parquet folder keyed by ``db_index``.

Two write modes:

* ``replace`` drops earlier content and writes the rows afresh;
* ``append`` first checks the new keys (null, repeated within the batch, or
  already stored) and refuses the whole append when any problem is found, so
  a failed append leaves the table as it was.

Writes are sorted by key within range partitions, so Parquet min/max
statistics let later key lookups and ``db_index > last`` scans skip row groups.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from chemsift import runtime


class KeyConflict(ValueError):
    """Raised when an append carries null, repeated or already stored keys."""

    def __init__(self, problems):
        self.problems = problems
        super().__init__(f"append refused: key problems {problems}")


def key_problems(new_keys: DataFrame, stored_keys: DataFrame | None, key: str = "db_index") -> DataFrame:
    """(key, problem, n_rows) for null keys, repeats within the batch and stored keys.

    ``new_keys`` holds one row per row to append, with column ``key`` (null
    allowed).  The batch is aggregated per key before any join, so a hot key
    shrinks to one row on the map side.
    """
    per_key = new_keys.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
    missing = per_key.where(F.col(key).isNull()).select(
        F.col(key).cast("bigint").alias(key), F.lit("missing").alias("problem"), "n_rows"
    )
    present = per_key.where(F.col(key).isNotNull())
    repeated = present.where(F.col("n_rows") >= 2).select(key, F.lit("repeated").alias("problem"), "n_rows")
    out = missing.unionByName(repeated)
    if stored_keys is not None:
        stored = stored_keys.select(key).where(F.col(key).isNotNull()).distinct()
        clash = present.join(stored, key, "left_semi").select(key, F.lit("stored").alias("problem"), "n_rows")
        out = out.unionByName(clash)
    return out.select(F.col(key).cast("bigint").alias(key), "problem", F.col("n_rows").cast("bigint"))


def read_compounds(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None when nothing was written there yet."""
    try:
        return spark.read.option("mergeSchema", "true").parquet(path)
    except AnalysisException:
        return None


def _layout(df: DataFrame, least: int = 1) -> DataFrame:
    n = max(df.rdd.getNumPartitions(), least)
    return df.repartitionByRange(n, "db_index").sortWithinPartitions("db_index")


def write_compounds(df: DataFrame, path: str, mode: str = "append", skip_problems: bool = False,
                    complete: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Write compound rows to ``path`` in ``replace`` or ``append`` mode.

    With ``skip_problems`` an append leaves out the rows whose key is null,
    repeated or stored, instead of refusing all rows.  ``complete`` adds columns to the
    rows of a ``replace`` once they are in order, so that wide ones are never shuffled.
    """
    spark = df.sparkSession
    if mode == "replace":
        if complete is None or read_compounds(spark, path) is not None:
            df = runtime.set_aside(df)  # the rows may be read from ``path`` itself
        rows = _layout(df) if complete is None else complete(_layout(df, runtime.parallelism(spark)))
        rows.write.mode("overwrite").parquet(path)
        return
    if mode != "append":
        raise ValueError(f"unknown mode {mode!r}")
    stored = read_compounds(spark, path)
    found = key_problems(df.select("db_index"), stored)
    if skip_problems:
        bad = runtime.materialize(found.where("db_index IS NOT NULL").select("db_index").distinct())
        df = df.where("db_index IS NOT NULL").join(bad, "db_index", "left_anti").select(df.columns)
    problems = [] if skip_problems else found.limit(20).collect()
    if problems:
        raise KeyConflict([tuple(r) for r in problems])
    _layout(df).write.mode("append").parquet(path)
