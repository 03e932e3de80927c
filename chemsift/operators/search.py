"""Nearest-compound search: exact Tanimoto top-k, Hamming top-k and the LSH path.

Plan shape of an exact search (the same for one request or thousands):

1. requests are normalized (k null -> 20) and reduced to their distinct
   query compounds, each with the largest k asked for it;
2. the query fingerprints are fetched by a broadcast join (their number is
   counted first) - each query is fingerprinted once, never per pair;
3. every task scans its slice of the valid fingerprints against all queries
   and keeps its best K per query (:mod:`chemsift.operators.topk`);
4. the survivors are ranked per query across tasks (ratio desc, db_index
   asc) and cut to each request's k;
5. only then are id and smiles looked up (late materialization).

The LSH path probes every index shard for the Hamming-nearest codes, rescores
those candidates exactly, keeps k per shard and merges the shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chemsift import runtime, settings
from chemsift.functions import bits
from chemsift.operators import topk
from chemsift.operators.fingerprints import valid_fingerprints
from chemsift.operators.numbering import ranks_within

RESULT_COLUMNS = ["request_id", "rank", "db_index", "ID", "SMILES", "Score"]


def normalize_requests(requests: DataFrame) -> DataFrame:
    """k (null -> 20), probe (null -> k) and mode (trimmed, lower-cased, null -> exact)."""
    k = F.coalesce(F.col("k"), F.lit(settings.DEFAULT_K)).cast("int")
    mode = F.lower(F.trim(F.col("mode")))
    return requests.select(
        "request_id", "query_ref", "smiles",
        k.alias("k"),
        F.coalesce(F.col("probe").cast("int"), k).alias("probe"),
        F.coalesce(mode, F.lit("exact")).alias("mode"),
        F.col("mode").isNull().alias("mode_was_null"),
    )


def by_reference(requests: DataFrame) -> DataFrame:
    """Normalized requests served by a stored compound: query_ref set and k >= 1."""
    return normalize_requests(requests).where(F.col("query_ref").isNotNull() & (F.col("k") >= 1))


def query_table(served: DataFrame, store: DataFrame, k_col: str = "k") -> DataFrame:
    """Distinct queries (qkey, fp, k) with the largest ``k_col`` asked of each.

    Queries whose compound has no valid fingerprint drop out here.  The
    distinct references are counted before being broadcast into the scan.
    """
    refs = served.groupBy(F.col("query_ref").alias("qkey")).agg(F.max(k_col).alias("k"))
    valid = valid_fingerprints(store).withColumnRenamed("db_index", "qkey")
    return runtime.join_sized(valid, refs, "qkey").select("qkey", "fp", "k")


def _task_count(df: DataFrame) -> int:
    return max(df.rdd.getNumPartitions(), runtime.parallelism(df.sparkSession))


def ranked_neighbours(candidates: DataFrame, queries: DataFrame, metric: str = topk.TANIMOTO,
                      group_col: str | None = None) -> DataFrame:
    """Rank per query (and group) the candidates the tasks keep.

    Returns qkey, [grp,] rank, db_index and a, b (common/either or
    hamming/0), with rank <= the query's k.  Ranking uses a window when a
    query's survivors are few (k x tasks), otherwise global positions.
    """
    kept = topk.top_k_candidates(candidates, queries, metric, group_col)
    asked = queries.agg(F.max("k"), F.count("*")).first()
    # Tiles keep k rows each, however many there are; only tasks have a known number.
    bound = int(asked[0] or 0) * _task_count(candidates) if asked[1] <= settings.MAX_BROADCAST_QUERIES else None
    if metric == topk.TANIMOTO:
        kept = kept.withColumn("ratio", bits.tanimoto_ratio("a", "b"))
        order = [F.col("ratio").desc(), F.col("db_index").asc()]
    else:
        order = [F.col("a").asc(), F.col("db_index").asc()]
    group = ["qkey"] + (["grp"] if group_col else [])
    ranked = ranks_within(kept, group, order, max_group_rows=bound)
    limits = queries.select("qkey", F.col("k").alias("_k"))
    return runtime.join_sized(ranked, limits, "qkey").where(F.col("rank") <= F.col("_k")).drop("_k")


def attach_text(rows: DataFrame, store: DataFrame) -> DataFrame:
    """Add id and smiles of each row's db_index (rows first written to the checkpoint folder)."""
    fixed = runtime.materialize(rows)
    text = store.select("db_index", "id", "smiles")
    return runtime.join_sized(text, fixed, "db_index")


def exact_search(store: DataFrame, requests: DataFrame) -> DataFrame:
    """request_id, rank, db_index, ratio of the exact top-k by Tanimoto."""
    served = by_reference(requests)
    queries = runtime.materialize(query_table(served, store))
    ranked = ranked_neighbours(valid_fingerprints(store), queries)
    asks = served.select("request_id", F.col("query_ref").alias("qkey"), F.col("k").alias("_k"))
    return (
        runtime.join_sized(ranked, asks, "qkey")
        .where(F.col("rank") <= F.col("_k"))
        .select("request_id", F.col("rank").cast("int"), "db_index", "ratio")
    )


def finish(rows: DataFrame, store: DataFrame, *more: str) -> DataFrame:
    """Attach ID, SMILES and the rounded Score; names applied last.  ``more`` columns follow request_id."""
    with_text = attach_text(rows, store)
    return with_text.select(
        "request_id", *more, F.col("rank").cast("int").alias("rank"), "db_index",
        F.col("id").alias("ID"), F.col("smiles").alias("SMILES"),
        bits.round4("ratio").alias("Score"),
    )


def search_exact(store: DataFrame, requests: DataFrame) -> DataFrame:
    return finish(exact_search(store, requests), store)


def hamming_search(store: DataFrame, requests: DataFrame) -> DataFrame:
    """request_id, rank, db_index, hamming: nearest fingerprints by differing bits."""
    served = by_reference(requests)
    queries = runtime.materialize(query_table(served, store))
    ranked = ranked_neighbours(valid_fingerprints(store), queries, topk.HAMMING)
    asks = served.select("request_id", F.col("query_ref").alias("qkey"), F.col("k").alias("_k"))
    return (
        runtime.join_sized(ranked, asks, "qkey")
        .where(F.col("rank") <= F.col("_k"))
        .select("request_id", F.col("rank").cast("int"), "db_index", F.col("a").cast("int").alias("hamming"))
    )


# ---------------------------------------------------------------- LSH path


def lsh_served(requests: DataFrame) -> DataFrame:
    """Requests by reference whose probe is at least 1."""
    return by_reference(requests).where(F.col("probe") >= 1)


def shard_candidates(index: DataFrame, store: DataFrame, requests: DataFrame,
                     seed: int = settings.DEFAULT_LSH_SEED) -> DataFrame:
    """Per request and shard, the ``probe`` entries nearest by code Hamming distance.

    Returns request_id, qkey, shard, rank, db_index, hamming.
    """
    from chemsift.operators.lsh import with_codes

    served = lsh_served(requests)
    queries = query_table(served, store, "probe")
    coded = runtime.materialize(with_codes(queries, seed, keep=("qkey", "k")))
    q_codes = coded.select("qkey", F.col("code").alias("fp"), "k")
    entries = index.select("db_index", F.col("code").alias("fp"), "shard")
    ranked = ranked_neighbours(entries, q_codes, topk.HAMMING, group_col="shard")
    asks = served.select("request_id", F.col("query_ref").alias("qkey"), F.col("probe").alias("_p"))
    return (
        runtime.join_sized(ranked, asks, "qkey")
        .where(F.col("rank") <= F.col("_p"))
        .select("request_id", "qkey", F.col("grp").alias("shard"), F.col("rank").cast("int"),
                "db_index", F.col("a").cast("int").alias("hamming"))
    )


def exact_ratios(pairs: DataFrame, prints: DataFrame, queries: DataFrame) -> DataFrame:
    """Add the exact Tanimoto ratio to pairs of a query and a compound (qkey, db_index, ...).

    Fingerprints come from ``prints`` (db_index, fp) and ``queries`` (qkey, fp).  The
    pairs may be many times the compounds; they are read once and never written aside.
    """
    with_fp = pairs.join(prints.select("db_index", "fp"), "db_index")
    return topk.with_ratio(runtime.join_sized(with_fp, queries.select("qkey", F.col("fp").alias("query_fp")), "qkey"))


def rescore(candidates: DataFrame, store: DataFrame, requests: DataFrame) -> DataFrame:
    """Exact Tanimoto ratio of each (request, candidate) against the request's query."""
    queries = runtime.materialize(query_table(lsh_served(requests), store))
    return exact_ratios(candidates, valid_fingerprints(store), queries)


def rerank_shards(candidates: DataFrame, store: DataFrame, requests: DataFrame) -> DataFrame:
    """Per request and shard, the best k candidates by exact ratio.

    Returns request_id, shard, rank, db_index, ratio.
    """
    scored = rescore(candidates, store, requests)
    k = by_reference(requests).select("request_id", F.col("k").alias("_k"))
    ranked = ranks_within(scored, ["request_id", "shard"], [F.col("ratio").desc(), F.col("db_index")],
                          max_group_rows=settings.MAX_WINDOW_GROUP)
    return (
        runtime.join_sized(ranked, k, "request_id")
        .where(F.col("rank") <= F.col("_k"))
        .select("request_id", "shard", F.col("rank").cast("int"), "db_index", "ratio")
    )


def merge_shards(reranked: DataFrame, requests: DataFrame) -> DataFrame:
    """One best-k list per request from the per-shard lists (nothing removed first)."""
    k = by_reference(requests).select("request_id", F.col("k").alias("_k"))
    ranked = ranks_within(reranked.drop("rank"), ["request_id"], [F.col("ratio").desc(), F.col("db_index")],
                          max_group_rows=settings.MAX_WINDOW_GROUP)
    return (
        runtime.join_sized(ranked, k, "request_id")
        .where(F.col("rank") <= F.col("_k"))
        .select("request_id", F.col("rank").cast("int"), "db_index", "ratio")
    )


def lsh_search(index: DataFrame, store: DataFrame, requests: DataFrame,
               seed: int = settings.DEFAULT_LSH_SEED) -> DataFrame:
    """request_id, rank, db_index, ratio of the approximate top-k."""
    cands = shard_candidates(index, store, requests, seed)
    return merge_shards(rerank_shards(cands, store, requests), requests)


def recall(exact: DataFrame, approx: DataFrame) -> DataFrame:
    """Per request: n_exact, hits (approx rows at least as good as the last exact) and recall."""
    last = runtime.materialize(exact.groupBy("request_id").agg(  # read twice
        F.count(F.lit(1)).cast("int").alias("n_exact"),
        F.max_by("ratio", F.col("rank")).alias("_floor"),
    ))
    hits = (
        approx.join(last.select("request_id", "_floor"), "request_id")
        .where(F.col("ratio") >= F.col("_floor"))
        .groupBy("request_id").agg(F.count(F.lit(1)).cast("int").alias("hits"))
    )
    return last.join(hits, "request_id", "left").select(
        "request_id", "n_exact", F.coalesce("hits", F.lit(0)).cast("int").alias("hits"),
        (F.coalesce("hits", F.lit(0)) / F.col("n_exact")).cast("double").alias("recall"),
    )
