import struct

from pyspark.sql import functions as F

from chemsift.functions import bits


def _fp_bytes(set_bits):
    words = [0] * 16
    for b in set_bits:
        words[b // 64] |= 1 << (b % 64)
    return struct.pack(">16Q", *words)


def test_decode_encode_round_trip_keeps_edge_bits(spark):
    rows = [(1, _fp_bytes([0, 63, 64, 1023])), (2, bytes(128)), (3, None), (4, b"\x01" * 16), (5, bytes(129))]
    df = spark.createDataFrame(rows, "db_index long, fingerprints binary")
    out = df.select("db_index", "fingerprints", bits.decode_words("fingerprints").alias("fp")).withColumn(
        "n_on", bits.popcount("fp")).withColumn("back", bits.encode_words("fp")).orderBy("db_index").collect()
    assert out[0]["n_on"] == 4 and out[0]["back"] == out[0]["fingerprints"]
    assert out[0]["fp"][0] == (1 | (1 << 63)) - (1 << 64)  # bit 63 makes word 0 negative
    assert out[0]["fp"][1] == 1 and out[0]["fp"][15] == -(1 << 63)
    assert out[1]["fp"] == [0] * 16 and out[1]["n_on"] == 0 and out[1]["back"] == bytes(128)
    assert out[2]["fp"] is None and out[3]["fp"] is None and out[4]["fp"] is None


def test_round4_matches_python_round_on_every_ratio(spark):
    ratios = (
        spark.range(1, 1025).withColumnRenamed("id", "u")
        .select("u", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("u"))).alias("c"))
        .withColumn("x", F.col("c") / F.col("u"))
        .withColumn("s", bits.round4("x"))
    )
    pdf = ratios.toPandas()
    bad = [(c, u) for c, u, s in zip(pdf.c, pdf.u, pdf.s) if round(c / u, 4) != s]
    assert len(pdf) == 525824  # c in 0..u for u in 1..1024
    assert bad == []
    fixed = dict(((c, u), s) for c, u, s in zip(pdf.c, pdf.u, pdf.s))
    assert fixed[(1, 32)] == 0.0312 and fixed[(1, 160)] == 0.0063 and fixed[(3, 160)] == 0.0187


def test_pack_dense_and_set_bits_agree(spark):
    df = spark.createDataFrame([([0, 63, 64, 1023, 64],), (None,), ([],)], "pos array<int>")
    out = df.withColumn("fp", bits.pack_positions("pos")).withColumn("n_on", bits.popcount("fp")) \
        .withColumn("dense", bits.to_dense("fp")).withColumn("back", bits.set_bits("fp")).collect()
    assert out[0]["n_on"] == 4 and sum(out[0]["dense"]) == 4 and out[0]["back"] == [0, 63, 64, 1023]
    assert out[1]["fp"] is None
    assert out[2]["fp"] == [0] * 16 and out[2]["n_on"] == 0


def test_tanimoto_ratio_is_zero_for_two_empty_fingerprints(spark):
    df = spark.createDataFrame([(0, 0), (3, 7)], "c int, u int")
    assert [r[0] for r in df.select(bits.tanimoto_ratio("c", "u")).collect()] == [0.0, 3 / 7]
