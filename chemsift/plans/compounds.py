"""Jobs over the stored compound table: validity, codes, statistics, index builds.

Each job takes (spark, tables_dir) and reads ``compound_store`` (and, where
named, other tables) from that folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chemsift import runtime, settings
from chemsift.functions import bits
from chemsift.operators import featurizers
from chemsift.operators import fingerprints as fps
from chemsift.operators.clusters import cluster
from chemsift.operators.index import assign_shards as _assign_shards
from chemsift.operators.index import shard_stats
from chemsift.operators.lsh import with_codes
from chemsift.operators.pairs import similarity_join as _similarity_join
from chemsift.operators.requests import validate, verify_saved_scores
from chemsift.sources.files import read_table


def _store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "compound_store")


def split_valid_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored row with status valid / missing / wrong_length and its byte length."""
    return fps.split_valid(_store(spark, tables_dir))


def decode_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored bytes as 16 longs and a bit count; null for any other length."""
    return fps.decode(_store(spark, tables_dir))


def encode_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode valid fingerprints and encode them back to 128 bytes."""
    return fps.encode(fps.decode(fps.valid_rows(_store(spark, tables_dir), "db_index", "fingerprints")))


def to_dense(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1024 floats of 0/1 per valid fingerprint."""
    return fps.dense_vectors(_store(spark, tables_dir))


def table_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts: all, with a fingerprint, with a valid one; and the column count."""
    return fps.table_stats(_store(spark, tables_dir))


def high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The largest db_index with a valid fingerprint, -1 when none."""
    return fps.high_water_mark(_store(spark, tables_dir))


def rows_after_checkpoint(spark: SparkSession, tables_dir: str, last: int = -1) -> DataFrame:
    """Stored rows with a key above ``last`` (the filter reaches the Parquet scan)."""
    return fps.rows_after(_store(spark, tables_dir), last)


def bit_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each of the 1024 bits is set among valid fingerprints."""
    return fps.bit_frequencies(_store(spark, tables_dir))


def bit_count_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of set-bit counts over valid fingerprints."""
    return fps.bit_count_histogram(_store(spark, tables_dir))


def identical_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of two or more rows with byte-identical valid fingerprints."""
    return fps.identical_groups(_store(spark, tables_dir))


def score_against_compound(spark: SparkSession, tables_dir: str, q: int | None = None) -> DataFrame:
    """Tanimoto of every valid row to compound ``q`` (default: smallest valid key)."""
    store = _store(spark, tables_dir)
    valid = fps.valid_rows(store, "db_index", "fingerprints")
    if q is None:
        q = valid.agg(F.min("db_index")).collect()[0][0]
    row = None if q is None else fps.decode(valid.where(F.col("db_index") == F.lit(q))).select("fp").first()
    if row is None:
        return spark.createDataFrame([], "db_index long, common int, either int, ratio double")
    return fps.score_against(store, row["fp"])


def lsh_codes(spark: SparkSession, tables_dir: str, seed: int = settings.DEFAULT_LSH_SEED) -> DataFrame:
    """Sign code of every valid fingerprint under the seeded +/-1 projection."""
    valid = fps.valid_fingerprints(_store(spark, tables_dir))
    return with_codes(valid, seed)


def assign_shards(spark: SparkSession, tables_dir: str,
                  shard_size: int = settings.DEFAULT_SHARD_SIZE) -> DataFrame:
    """Shard of every valid row: consecutive keys, fixed size."""
    return _assign_shards(_store(spark, tables_dir), shard_size).select("db_index", "shard")


def build_index(spark: SparkSession, tables_dir: str,
                shard_size: int = settings.DEFAULT_SHARD_SIZE,
                seed: int = settings.DEFAULT_LSH_SEED, rejects_path: str | None = None) -> DataFrame:
    """Build the LSH index into a new folder; returns its entries as written.

    Rows with null or wrong-length fingerprints are left out and reported, with
    the reason, in the table at ``rejects_path`` (by default beside the index).
    """
    from chemsift.plans.incremental import build_index_at

    store = _store(spark, tables_dir)
    path = runtime.scratch_path(spark, "lsh-index")
    return build_index_at(spark, store, path, shard_size, seed, rejects_path or f"{path}-rejects")


def scan_index(spark: SparkSession, tables_dir: str,
               shard_size: int = settings.DEFAULT_SHARD_SIZE) -> DataFrame:
    """Every entry of an index written by build_index, shard from the folder layout."""
    return build_index(spark, tables_dir, shard_size)


def index_stats(spark: SparkSession, tables_dir: str,
                shard_size: int = settings.DEFAULT_SHARD_SIZE) -> DataFrame:
    """Per shard: entries, first and last key, code width."""
    return shard_stats(build_index(spark, tables_dir, shard_size))


def index_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows an index build leaves out, with the reason."""
    return fps.rejected(_store(spark, tables_dir))


def fold_token_bits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token-hash fingerprint of every stored SMILES."""
    store = _store(spark, tables_dir)
    folded = featurizers.token_fold_fp(store.select("db_index", "smiles"))
    return folded.select("db_index", "fp", bits.popcount("fp").alias("n_on"))


def custom_featurizer(spark: SparkSession, tables_dir: str, fn=featurizers.code_points) -> DataFrame:
    """Fingerprint every stored SMILES with a caller's function (default: code points)."""
    store = runtime.spread(_store(spark, tables_dir).select("db_index", "smiles"))
    return featurizers.apply_featurizer(store, fn).select("db_index", "fp", "n_on")


def sql_fingerprint(spark: SparkSession, tables_dir: str, fn=featurizers.code_points) -> DataFrame:
    """generate_fingerprint(smiles) registered for SQL and queried over the store."""
    featurizers.register_sql_fingerprint(spark, fn)
    view = f"compound_store_{runtime.new_id()[:12]}"
    runtime.spread(_store(spark, tables_dir).select("db_index", "smiles")).createOrReplaceTempView(view)
    return spark.sql(f"SELECT db_index, generate_fingerprint(smiles) AS fingerprint FROM {view}")


def similarity_join(spark: SparkSession, tables_dir: str, threshold: float = 0.8) -> DataFrame:
    """All pairs of valid fingerprints with Tanimoto at least ``threshold``."""
    return _similarity_join(_store(spark, tables_dir), threshold)


def fingerprint_parity(spark: SparkSession, tables_dir: str,
                       featurizer: featurizers.NamedFeaturizer = featurizers.TOKEN_RUNS) -> DataFrame:
    """Where a featurizer's bits differ from those that a chemistry toolkit exported for the same SMILES."""
    return featurizers.parity(read_table(spark, tables_dir, "toolkit_fingerprints"), featurizer)


def cluster_catalog(spark: SparkSession, tables_dir: str, threshold: float = 0.8) -> DataFrame:
    """Every compound's cluster of similar ones, named by the compound at its centre."""
    return cluster(_store(spark, tables_dir), threshold)


def validate_requests(spark: SparkSession, tables_dir: str, rejects_path: str | None = None) -> DataFrame:
    """A status for every search request; rejected ones are also written to their own table."""
    status = runtime.materialize(
        validate(read_table(spark, tables_dir, "search_requests"), _store(spark, tables_dir)))
    path = rejects_path or runtime.scratch_path(spark, "rejected-requests")
    # Requests by SMILES are valid and served by their own jobs.
    status.where(~F.col("status").isin("ok", "smiles_query")).write.mode("overwrite").parquet(path)
    return status


def verify_hits_stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved hit scores recomputed from stored fingerprints, with a match flag."""
    return verify_saved_scores(
        read_table(spark, tables_dir, "reported_hits"),
        read_table(spark, tables_dir, "search_requests"),
        _store(spark, tables_dir),
    )


# Reference SQL (DuckDB) used by the tests.  Tanimoto counts do not depend on
# the bit layout, so they compare the raw 128 bytes as bit strings.
_VALID = "octet_length(fingerprints) = 128"

SPLIT_VALID_FINGERPRINTS_SQL = f"""
SELECT db_index, CASE WHEN fingerprints IS NULL THEN 'missing' WHEN {_VALID} THEN 'valid'
                      ELSE 'wrong_length' END AS status,
       octet_length(fingerprints)::INTEGER AS n_bytes
FROM compound_store
"""

INDEX_REJECTS_SQL = f"""
SELECT db_index, CASE WHEN fingerprints IS NULL THEN 'missing' ELSE 'wrong_length' END AS status,
       octet_length(fingerprints)::INTEGER AS n_bytes
FROM compound_store WHERE fingerprints IS NULL OR NOT {_VALID}
"""

TABLE_STATS_SQL = f"""
SELECT count(*) AS rows, count(fingerprints) AS with_fp,
       count(*) FILTER (WHERE {_VALID}) AS valid_fp, 5 AS n_columns
FROM compound_store
"""

HIGH_WATER_MARK_SQL = f"SELECT coalesce(max(db_index), -1) AS last_key FROM compound_store WHERE {_VALID}"

ROWS_AFTER_CHECKPOINT_SQL = "SELECT db_index, fingerprints FROM compound_store WHERE db_index > -1"

ENCODE_FINGERPRINTS_SQL = f"SELECT db_index, fingerprints FROM compound_store WHERE {_VALID}"

BIT_COUNT_HISTOGRAM_SQL = f"""
SELECT bit_count(fingerprints::BIT)::INTEGER AS n_on, count(*) AS n_rows
FROM compound_store WHERE {_VALID} GROUP BY 1
"""

# Bit b sits in byte 8*(b // 64) + 7 - (b % 64) // 8, at position b % 8 from
# the least significant end; DuckDB numbers bit-string positions from the left.
BIT_FREQUENCIES_SQL = f"""
WITH v AS (SELECT fingerprints::BIT AS b FROM compound_store WHERE {_VALID}),
n AS (SELECT count(*) AS n FROM v),
bits AS (SELECT range::INTEGER AS bit FROM range(1024)),
c AS (
  SELECT bit, count(*) FILTER (WHERE get_bit(b, 8 * (64 * (bit // 64) // 8 + 7 - (bit % 64) // 8) + 7 - bit % 8) = 1) AS n_rows
  FROM bits, v GROUP BY bit)
SELECT bits.bit, coalesce(c.n_rows, 0) AS n_rows,
       CASE WHEN n.n > 0 THEN coalesce(c.n_rows, 0)::DOUBLE / n.n END AS fraction
FROM bits LEFT JOIN c ON c.bit = bits.bit, n
"""

IDENTICAL_FINGERPRINTS_SQL = f"""
SELECT min(db_index) AS first_key, fingerprints, count(*) AS n_rows, list_sort(list(db_index)) AS keys
FROM compound_store WHERE {_VALID} GROUP BY fingerprints HAVING count(*) >= 2
"""

SCORE_AGAINST_COMPOUND_SQL = f"""
WITH v AS (SELECT db_index, fingerprints::BIT AS b FROM compound_store WHERE {_VALID}),
q AS (SELECT b AS qb FROM v ORDER BY db_index LIMIT 1)
SELECT db_index, bit_count(b & qb)::INTEGER AS common,
       (bit_count(b) + bit_count(qb) - bit_count(b & qb))::INTEGER AS either,
       CASE WHEN bit_count(b) + bit_count(qb) - bit_count(b & qb) = 0 THEN 0.0
            ELSE bit_count(b & qb)::DOUBLE / (bit_count(b) + bit_count(qb) - bit_count(b & qb)) END AS ratio
FROM v, q
"""

ASSIGN_SHARDS_SQL = f"""
SELECT db_index, ((row_number() OVER (ORDER BY db_index) - 1) // 100000)::BIGINT AS shard
FROM compound_store WHERE {_VALID}
"""

INDEX_STATS_SQL = f"""
SELECT shard, count(*) AS entries, min(db_index) AS first_key, max(db_index) AS last_key, 1024 AS bits
FROM ({ASSIGN_SHARDS_SQL}) GROUP BY shard
"""

SIMILARITY_JOIN_SQL = f"""
WITH v AS (SELECT db_index, fingerprints::BIT AS b, bit_count(fingerprints::BIT) AS n FROM compound_store WHERE {_VALID}),
p AS (SELECT x.db_index AS a, y.db_index AS b, bit_count(x.b & y.b) AS c, x.n + y.n - bit_count(x.b & y.b) AS u
      FROM v x JOIN v y ON x.db_index < y.db_index)
SELECT a, b, CASE WHEN u = 0 THEN 0.0 ELSE c::DOUBLE / u END AS ratio FROM p
WHERE (CASE WHEN u = 0 THEN 0.0 ELSE c::DOUBLE / u END) >= 0.8
"""

KNN_GRAPH_SQL = f"""
WITH v AS (SELECT db_index, fingerprints::BIT AS b, bit_count(fingerprints::BIT) AS n FROM compound_store WHERE {_VALID}),
p AS (SELECT x.db_index AS query_key, y.db_index, bit_count(x.b & y.b) AS c, x.n + y.n - bit_count(x.b & y.b) AS u
      FROM v x, v y),
s AS (SELECT *, CASE WHEN u = 0 THEN 0.0 ELSE c::DOUBLE / u END AS ratio FROM p),
t AS (SELECT *, row_number() OVER (PARTITION BY query_key ORDER BY ratio DESC, db_index) AS rnk FROM s)
SELECT query_key, rnk::INTEGER AS rank, db_index, printf('%.4f', ratio)::DOUBLE AS "Score" FROM t WHERE rnk <= 20
"""

VALIDATE_REQUESTS_SQL = """
SELECT r.request_id,
  CASE WHEN r.k IS NOT NULL AND r.k < 1 THEN 'bad_k'
       WHEN r.mode IS NOT NULL AND lower(trim(r.mode)) NOT IN ('exact', 'lsh') THEN 'bad_mode'
       WHEN r.probe IS NOT NULL AND r.probe < 1 THEN 'bad_probe'
       WHEN r.query_ref IS NULL AND r.smiles IS NULL THEN 'no_query'
       WHEN r.query_ref IS NULL THEN 'smiles_query'
       WHEN s.db_index IS NULL THEN 'unknown_query'
       WHEN s.fingerprints IS NULL OR octet_length(s.fingerprints) <> 128 THEN 'invalid_query'
       ELSE 'ok' END AS status
FROM search_requests r LEFT JOIN compound_store s ON s.db_index = r.query_ref
"""

VERIFY_HITS_STORED_SQL = f"""
WITH h AS (SELECT DISTINCT * FROM reported_hits),
v AS (SELECT db_index, id, fingerprints::BIT AS b FROM compound_store WHERE {_VALID}),
hit AS (SELECT id, arg_min(b, db_index) AS hb FROM v GROUP BY id),
q AS (SELECT r.request_id, v.b AS qb FROM search_requests r JOIN v ON v.db_index = r.query_ref),
j AS (
  SELECT h.request_id, h.rank, h.hit_id, h.score, hit.hb, q.qb FROM h
  LEFT JOIN q ON q.request_id = h.request_id LEFT JOIN hit ON hit.id = h.hit_id),
s AS (
  SELECT *, CASE WHEN hb IS NULL OR qb IS NULL THEN NULL
                 WHEN bit_count(hb) + bit_count(qb) - bit_count(hb & qb) = 0 THEN 0.0
                 ELSE printf('%.4f', bit_count(hb & qb)::DOUBLE / (bit_count(hb) + bit_count(qb) - bit_count(hb & qb)))::DOUBLE
            END AS recomputed FROM j)
SELECT request_id, rank, hit_id, score, recomputed, score = recomputed AS "match" FROM s
"""
