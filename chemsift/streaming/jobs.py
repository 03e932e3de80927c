"""Restartable Structured Streaming jobs.

All three read files as they land in a folder (declared schema, oldest files
first, one file per micro-batch so chunk files keep their order), run to the
end of the available input (``trigger(availableNow=True)``) and stop.  Each
keeps a streaming checkpoint, and each micro-batch is idempotent against the
table it writes: re-running a batch after a crash finds its keys already
stored and adds nothing.  The result of the whole stream therefore does not
depend on how input is split into micro-batches or on stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chemsift import runtime, settings


def _run(stream: DataFrame, batch_fn, checkpoint_path: str, files_per_batch: int | None = None) -> None:
    query = (
        stream.writeStream.foreachBatch(batch_fn)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _source(spark: SparkSession, landing_path: str, schema: StructType | str,
            files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_path)


def stream_load_arrivals(spark: SparkSession, landing_path: str, table_path: str,
                         checkpoint_path: str, quarantine_path: str,
                         schema: StructType | str, fingerprint, files_per_batch: int | None = 1) -> None:
    """Load numbered-catalog chunk files into the compound table as they land.

    Each micro-batch is one ``resume_load``: keys already in the table (from
    earlier batches or the original load) are skipped, the winner of each new
    key is fingerprinted by ``fingerprint`` (rows -> rows with fp, n_on,
    error) and appended, and the other rows go to quarantine.
    """
    from chemsift.plans.arrivals import resume_load

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        resume_load(spark, batch, table_path, fingerprint, quarantine_path)

    _run(_source(spark, landing_path, schema, files_per_batch), per_batch, checkpoint_path)


def stream_index_arrivals(spark: SparkSession, landing_path: str, index_path: str,
                          checkpoint_path: str, schema: StructType | str,
                          shard_size: int = settings.DEFAULT_SHARD_SIZE,
                          seed: int = settings.DEFAULT_LSH_SEED,
                          files_per_batch: int | None = 1) -> None:
    """Keep the LSH index current as compound files are appended (in key order).

    Each micro-batch extends the index with its rows above the last indexed
    key, numbering on from the current entry count.  The compound rows seen so
    far are the landing folder's files; the index's settings file ties the
    index to them.
    """
    from chemsift.plans.incremental import extend_index

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        seen = spark.read.schema(schema).parquet(landing_path)
        known = batch.select("db_index")
        # The store as of this batch: everything up to the batch's largest key.
        top = known.agg(F.max("db_index")).collect()[0][0]
        if top is None:
            return
        extend_index(spark, seen.where(F.col("db_index") <= F.lit(top)), index_path, shard_size, seed)

    _run(_source(spark, landing_path, schema, files_per_batch), per_batch, checkpoint_path)


def stream_search_requests(spark: SparkSession, landing_path: str, store: DataFrame,
                           results_path: str, checkpoint_path: str, schema: StructType | str,
                           files_per_batch: int | None = 1) -> None:
    """Answer search requests as they land with their exact top k, appended to a results table.

    A re-run batch adds only the rows of its answers that the results table
    lacks, so a part-written answer is completed and none is given twice.
    """
    from chemsift.operators import search as S
    from chemsift.sources.compound_table import read_compounds

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        done = read_compounds(spark, results_path)
        answers = S.search_exact(store, batch)
        if done is not None:
            written = runtime.materialize(done.select("request_id", "rank").join(
                batch.select("request_id").distinct(), "request_id", "left_semi"))
            answers = answers.join(written, ["request_id", "rank"], "left_anti").select(answers.columns)
        answers.write.mode("append").parquet(results_path)

    _run(_source(spark, landing_path, schema, files_per_batch), per_batch, checkpoint_path)
