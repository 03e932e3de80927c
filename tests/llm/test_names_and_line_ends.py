"""Line ends of other systems, columns named like internal ones, and long texts without spaces."""

import random
import time

from pyspark.sql import functions as F

from chemsift.llm import boilerplate, pieces, simhash


def test_line_ends_make_no_difference(make_docs):
    notice = "this made-up notice is on eight sites"
    rows = [(i, f"{notice}{'\r' if i % 2 else ''}\ntext {i}", "en", f"s{i}") for i in range(8)]
    found = {r["doc_id"]: r["lines_removed"] for r in boilerplate.remove_boilerplate(make_docs(rows)).collect()}
    assert found == {i: int(i > 0) for i in range(8)}


def test_columns_keep_their_values(make_docs):
    notice = "this made-up notice is on eight sites"
    docs = make_docs([(i, f"{notice}\ntext {i} {'abcdefgh'[i] * 9}", "en", f"s{i}") for i in range(8)])
    names = ["_version", "_id", "_removed", "version", "id", "row", "whole", "lines_removed"]
    docs = docs.select("*", *[F.lit(f"own {n}").alias(n) for n in names])
    for cleaned in (boilerplate.drop_boilerplate(docs), simhash.keep_one_of_each(docs), boilerplate.remove_boilerplate(docs)):
        assert set(cleaned.columns) == set(docs.columns)
        for row in cleaned.collect():
            assert all(row[n] == f"own {n}" for n in names[:-1])
    assert {r["lines_removed"] for r in boilerplate.drop_boilerplate(docs).collect()} == {"own lines_removed"}


def test_texts_without_spaces_take_time_in_proportion():
    codec = pieces.codec(pieces.read_model())
    rng = random.Random(3)
    text = "".join(rng.choices("etaoinshrdlu", k=400_000))
    start = time.process_time()
    ids = codec.encode(text)
    assert time.process_time() - start < 10 and codec.decode(ids) == text
