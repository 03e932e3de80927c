import datetime as dt
from chemsift.sources.compound_table import KeyConflict, write_compounds

T0 = dt.datetime(2025, 1, 1)
SCHEMA = "db_index string, id string, smiles string, chunk int, arrived_at timestamp"


def _rows():
    # Made-up arrivals: junk keys, repeats across chunks, exact duplicates, a stored key.
    return [
        (" 10", "a", "C", 2, T0),
        ("10.0", "b", "N", 1, T0 + dt.timedelta(hours=1)),
        ("10", "c", "O", 1, T0),          # wins key 10: lowest chunk, earliest
        ("11", "d", "C", 1, T0),
        ("11", "d", "C", 1, T0),          # exact repeat: one of the two wins
        ("#N/A", "e", "C", 1, T0),
        ("-1", "f", "C", 1, T0),
        (None, "g", "C", 3, T0),
        ("5", "h", "C", 3, T0),           # already stored
    ]


def test_append_refuses_stored_and_repeated_keys(spark, scratch):
    path = scratch + "/table"
    schema = "db_index long, id string"
    write_compounds(spark.createDataFrame([(0, "a"), (2, "c")], schema), path, "replace")
    write_compounds(spark.createDataFrame([(1, "b")], schema), path, "append")
    for bad in ([(2, "x")], [(7, "x"), (7, "y")], [(None, "x")]):
        try:
            write_compounds(spark.createDataFrame(bad, schema), path, "append")
        except KeyConflict:
            pass
        else:
            raise AssertionError(f"append of {bad} was accepted")
    assert sorted(r[0] for r in spark.read.parquet(path).collect()) == [0, 1, 2]
    write_compounds(spark.createDataFrame([(9, "z")], schema), path, "replace")
    assert [r[0] for r in spark.read.parquet(path).collect()] == [9]
