from pyspark.sql import functions as F

from chemsift.operators.numbering import global_positions, ranks_within


def test_positions_are_gap_free_and_split_a_hot_key(spark):
    # A third of the rows share one key; the rest are distinct.
    rows = [("hot", i % 3) for i in range(3000)] + [(f"k{i:05d}", 0) for i in range(6000)]
    df = spark.createDataFrame(rows, "key string, x int").repartition(7)
    out = global_positions(df, ["key"], out="pos", start=10, partitions=6)
    pdf = out.toPandas().sort_values("pos")
    assert sorted(pdf["pos"]) == list(range(10, 10 + len(rows)))
    assert list(pdf["key"]) == sorted(pdf["key"])  # positions follow the order
    assert len(pdf) == 9000


def test_positions_ignore_partitioning(spark):
    df = spark.createDataFrame([(i % 97, i) for i in range(2000)], "a int, b int")
    one = global_positions(df.coalesce(1), ["a", "b"], out="pos").toPandas().sort_values("pos")
    many = global_positions(df.repartition(9), ["a", "b"], out="pos").toPandas().sort_values("pos")
    assert list(one["b"]) == list(many["b"])


def test_rank_paths_agree(spark):
    df = spark.createDataFrame([(i % 5, (i * 7) % 11, i) for i in range(500)], "g int, v int, i int")
    order = [F.col("v").desc(), F.col("i")]
    w = ranks_within(df, ["g"], order, max_group_rows=1000).toPandas().sort_values(["g", "rank"])
    big = ranks_within(df, ["g"], order).toPandas().sort_values(["g", "rank"])
    assert list(w["i"]) == list(big["i"]) and list(w["rank"]) == list(big["rank"])
