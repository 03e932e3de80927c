import bz2
import glob

from chemsift.operators.catalog import head_rows, number_catalog
from chemsift.plans.catalog import head_subset, prepare_catalog
from chemsift.sources import files

# Made-up listing rows with awkward text: stereo slashes, a CXSMILES suffix
# holding commas, quotes, edge spaces, empty and null values, repeats.
ODD = [
    ("F/C=C\\F", "VQ10"),
    ("CC |&1:3,5|", "VQ2"),
    ('C"C', " VQ3 "),
    ("", "VQ4"),
    (None, "VQ5"),
    ("CCO", None),
    ("CCO", "VQ10"),
    ("CCO", "VQ10"),
]


def test_tsv_round_trip_and_numbering(spark, scratch):
    df = spark.createDataFrame(ODD, "smiles string, id string").selectExpr("smiles", "id", "'LIB-0001' AS library")
    files.write_delimited(df.repartition(3), scratch + "/tsv", "\t", "bzip2", keep_empty=True)
    assert glob.glob(scratch + "/tsv/*.bz2")
    back = files.scan_listing(spark, scratch + "/tsv").toPandas()
    expected = sorted(((i, s if s != "" else None) for s, i in ODD), key=str)
    assert sorted(zip(back["id"], back["smiles"]), key=str) == sorted(expected, key=str)
    out = prepare_catalog(spark, scratch + "/tsv", scratch + "/csv").toPandas().sort_values("db_index")
    assert list(out["db_index"]) == list(range(len(ODD)))
    assert out.iloc[0]["id"] is None  # nulls first
    assert set(zip(out["id"], out["smiles"])) == set(expected)
    assert glob.glob(scratch + "/csv/*.csv.gz")


def test_numbering_from_an_offset_above_2_pow_31(spark):
    df = spark.createDataFrame([("a", "C"), ("b", "N")], "id string, smiles string")
    keys = [r[0] for r in number_catalog(df, start=2**31 + 5).orderBy("db_index").collect()]
    assert keys == [2**31 + 5, 2**31 + 6]


def test_head_subset_is_a_file_order_prefix(spark, scratch):
    src = spark.createDataFrame([(i, f"C{i}") for i in range(50)], "n int, smiles string")
    src.coalesce(1).write.parquet(scratch + "/src")
    table = spark.read.parquet(scratch + "/src")
    out = head_subset(spark, table, scratch + "/head", 7).orderBy("line").toPandas()
    assert list(out["n"]) == list(range(7)) and list(out["line"]) == list(range(7))
    [part] = glob.glob(scratch + "/head/*.bz2")
    lines = bz2.open(part, "rt").read().splitlines()
    assert lines[0] == "n\tsmiles" and lines[1:] == [f"{i}\tC{i}" for i in range(7)]
    assert head_rows(table, 0).count() == 0
