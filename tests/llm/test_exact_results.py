"""Operators with exact results, held against brute force or the library they stand in for."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chemsift.llm import boilerplate, mixing, pieces, preferences, simhash, topk, versions

MODEL = pieces.read_model()
LIBRARY = sentencepiece.SentencePieceProcessor(model_proto=MODEL)


@settings(max_examples=400, deadline=None)
@given(st.text(st.one_of(st.sampled_from("ab eithnr .,\n\t▁é漢<>0x1"), st.characters(exclude_categories=["Cs"])), max_size=80))
def test_pieces_equal_the_library(text):
    ids = LIBRARY.encode(text)
    assert pieces.codec(MODEL).encode(text) == ids
    assert pieces.codec(MODEL).decode(ids) == LIBRARY.decode(ids)


def test_pieces_of_real_texts_equal_the_library(spark, tables_dir):
    docs = spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    for row in pieces.encode_texts(docs, MODEL).collect():
        assert row["ids"] == LIBRARY.encode(texts[row["doc_id"]])
        assert row["decoded"] == LIBRARY.decode(row["ids"])


def _plain_fingerprint(text):
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_brute_force(make_docs, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 8)  # so that crowded buckets are cut
    rng = random.Random(5)
    base = [f"w{i}" for i in range(400)]
    texts = ["", "one", "One TWO", "a b c", "A B C"]
    for _ in range(60):
        words = list(base)
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = f"new{rng.randrange(99)}"
        texts.append(" ".join(words))
    texts += [" ".join(rng.choices(base, k=30)) for _ in range(30)]
    prints = [_plain_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 3) for i in range(len(texts))]
    found = simhash.near_duplicates(make_docs([(i, t, "en", "a") for i, t in enumerate(texts)])).collect()
    assert {r["doc_id"]: (r["fp"] % 2**64, r["component_id"]) for r in found} == dict(enumerate(zip(prints, group)))


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    # Small values make ties; the large ones leave the range that doubles hold exactly.
    for scale in (2, 400_000_000):
        vectors = rng.integers(-scale, scale, (700, 6))
        vectors[300:] += np.array([scale // 2] * 3 + [0] * 3)
        codes = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, codes array<long>")
        found = defaultdict(list)
        for r in topk.top_k(codes, codes.where("vec_id % 50 = 0"), 7).orderBy("query_id", "rank").collect():
            found[r["query_id"]].append((r["vec_id"], r["score"]))
        exact = vectors.astype(object)
        for q in range(0, 700, 50):
            scores = sorted((-int(exact[q] @ exact[i]), i) for i in range(700) if i != q)[:7]
            assert found[q] == [(i, -s) for s, i in scores]


def test_unusable_vectors_take_no_part(spark):
    rows = [(1, [0.5, -0.01]), (2, [1.0, 1.0]), (3, None), (4, [None, 1.0]), (5, [float("nan"), 1.0]), (6, [float("inf"), 0.0])]
    codes = topk.quantize(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    assert {r["vec_id"]: r["codes"] for r in codes.collect()} == {1: [32, -1], 2: [64, 64]}
    assert [tuple(r) for r in topk.top_k(codes, codes.where("vec_id = 1")).collect()] == [(1, 1, 2, 31 * 64)]
    assert topk.top_k(codes, codes.where("vec_id = 9")).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.text("ab.\n ", max_size=40), st.text("ab.\n ", max_size=40)), min_size=1, max_size=6))
def test_peeling_recovers_the_differing_paragraphs(texts):
    pairs = [(versions.digests(a), versions.digests(b)) for a, b in texts]
    for (a, b), (only_a, only_b) in zip(pairs, versions.differing(pairs)):
        assert set(only_a.tolist()) == set(a.tolist()) - set(b.tolist())
        assert set(only_b.tolist()) == set(b.tolist()) - set(a.tolist())


def test_peeling_gives_up_a_cell_that_looks_like_another_digest():
    (digest,) = versions.digests("a paragraph that is in neither text")
    other = versions.digests("one more paragraph")
    tables = versions.Tables.of([np.empty(0, np.uint64), other])
    cells = np.flatnonzero(versions.Tables.of([np.array([digest])]).count)
    wrong = next(c for c in range(tables.start[1]) if c not in cells)
    # As several digests in one cell do when their combination happens to look like a single one.
    tables.count[wrong], tables.keys[wrong] = 1, digest
    keys, owners, _, emptied = tables.peel()
    assert emptied.tolist() == [False, True]
    assert keys[owners == 1].tolist() == other.tolist()


def test_edits_take_the_beginning_of_the_next_document(spark, make_docs):
    texts = {i: "".join(random.Random(i).choices("abé漢 .\n", k=i * 3)) for i in range(40)}
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    found = versions.compare_with_edits(make_docs([(i, t, "en", "a") for i, t in texts.items()])).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    for r in found:
        own, after = texts[r["doc_id"]], texts[(r["doc_id"] - 1) % 40]
        half = len(own) // 2
        assert r["edited"] == own[:len(own) - half] + after[:half] and r["n_chars"] == len(own)
    assert len({r["doc_id"] for r in found}) == len(found) == 40


def test_likeness_follows_from_the_returned_fingerprints(spark, tables_dir):
    docs = spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    order = sorted(texts, reverse=True)
    following = dict(zip(order, order[1:] + order[:1]))
    rows = versions.compare_with_edits(docs).collect()
    prints = {r["doc_id"]: r["fingerprint"] for r in rows}

    def plain(a, b):
        a, b = set(versions.digests(a).tolist()), set(versions.digests(b).tolist())
        return len(a & b) / len(a | b) if a | b else 1.0

    told = 0
    for r in rows:
        after = following[r["doc_id"]]
        assert r["near_edited"] == plain(texts[r["doc_id"]], r["edited"])
        assert r["near_next"] == plain(texts[r["doc_id"]], texts[after])
        near_edited = versions.compare_fingerprints(r["fingerprint"], r["edited_fingerprint"])
        assert near_edited in (None, r["near_edited"])
        assert versions.compare_fingerprints(r["fingerprint"], prints[after]) in (None, r["near_next"])
        told += near_edited is not None
    assert told > 0.9 * len(rows)


def test_boilerplate_stays_once(make_docs):
    common, rare = "all rights reserved by the owner", "this line is on three sites only"
    rows = [(i, f"text number {i} has its own words\n {common}\nshort line\n{common}" + (f"\n{rare}" if i < 3 else ""), "en", f"s{i % 6}")
            for i in range(12)]
    cleaned = {r["doc_id"]: r for r in boilerplate.remove_boilerplate(make_docs(rows)).collect()}
    assert cleaned[0]["text"] == f"text number 0 has its own words\n {common}\nshort line\n{rare}"
    assert cleaned[1]["text"] == f"text number 1 has its own words\nshort line\n{rare}"
    assert [cleaned[i]["lines_removed"] for i in (0, 1, 11)] == [1, 2, 2]


def test_spread_near_the_threshold_is_exact(make_docs):
    rows = [(100 * n + i, f"a line that is on {n} different sites", "en", f"s{i}") for n in (4, 5, 6, 60) for i in range(n)]
    found = boilerplate.widespread(boilerplate.document_lines(make_docs(rows)))
    assert sorted(r["first_id"] for r in found.collect()) == [500, 600, 6000]


def test_documents_without_a_site_count_as_one(make_docs):
    line = "a line that is on four named sites and one unnamed"
    rows = [(i, line, "en", site) for i, site in enumerate(["a", "b", "c", "d", None, None, ""])]
    rows += [(10 + i, f"{line} less", "en", site) for i, site in enumerate(["a", "b", "c", None, ""])]
    found = boilerplate.widespread(boilerplate.document_lines(make_docs(rows))).collect()
    assert [(r["first_id"], r["sites"]) for r in found] == [(0, 5)]


def test_different_texts_with_one_id_stay_apart(make_docs):
    common = "all rights reserved by the owner"
    texts = [f"{common}\nfirst text of its own words", f"second text has quite other words\n{common}"]
    docs = make_docs([(i, f"{common}\n{i}", "en", f"s{i}") for i in range(5)] + [(9, t, "en", "a") for t in texts])
    cleaned = [r["text"] for r in boilerplate.remove_boilerplate(docs).where("doc_id = 9").collect()]
    assert sorted(cleaned) == ["first text of its own words", "second text has quite other words"]
    kept = simhash.keep_one_of_each(docs.where("doc_id = 9").union(docs.where("doc_id = 9")))
    assert sorted(r["text"] for r in kept.collect()) == sorted(texts)


def test_short_and_unspaced_lines_are_counted(make_docs):
    # Made-up notices; the third is short and on too few sites to tell it from a chance repeat.
    notices = {"All rights reserved.": 20, "版权所有，未经许可不得转载本站内容": 5, "Read on.": 19}
    rows = [(100 * n + i, f"{line}\ntext {n} {i}", "en", f"s{i}") for n, (line, sites) in enumerate(notices.items()) for i in range(sites)]
    removed = Counter(r["doc_id"] // 100 for r in boilerplate.remove_boilerplate(make_docs(rows)).collect() if r["lines_removed"])
    assert removed == {0: 19, 1: 4}


@pytest.mark.parametrize("weights", [
    {"a": 9.0, "b": 1.0}, {"a": 1.0, "b": 1.0, "c": 1.0}, {"a": 19.0} | {f"s{i}": 1.0 for i in range(19)},
    {"a": 5.0, "b": 3.0, "c": 1.0, "d": 0.5, "e": 0.01}, {"a": 2**0.5, "b": 3**0.5, "c": 0.1, "d": 1e-9}])
def test_schedule_stays_within_one_block_of_the_given_weights(spark, weights):
    table = spark.createDataFrame(list(weights.items()), "source string, weight double")
    plan = {r["source"]: r for r in mixing.schedule(table, 1000, 200).collect()}
    block = 1000 * mixing.PARTS
    turns = {}
    for source, row in plan.items():
        starts = [t for turns_of_block in row["turns"] for t in turns_of_block]
        assert len(row["turns"]) == row["blocks"]
        for turn, end in zip(starts, [t["start"] for t in starts[1:]] + [row["share"]]):
            turns[turn["slot"]] = source, end - turn["start"]
    assert sorted(turns) == list(range(next(iter(plan.values()))["slots"]))
    taken, total = Counter(), 0
    for slot in range(10 * len(turns)):
        source, length = turns[slot % len(turns)]
        assert 0 < length <= block + 1
        taken[source] += length
        total += length
        for s, weight in weights.items():
            assert abs(taken[s] - total * weight / sum(weights.values())) < block


def test_mix_orders_documents_by_the_given_weights(spark, make_docs):
    table = spark.createDataFrame([("a", 2.0), ("b", 1.0)], "source string, weight double")
    docs = make_docs([(i, "x" * 10, "en", "a" if i % 3 else "b") for i in range(300)] + [(300, "left out", "en", "z")])
    rows = mixing.mix(docs, table, block_chars=20).collect()
    assert len(rows) == 301 and [r["doc_id"] for r in rows if r["slot"] is None] == [300]
    for source, count in (("a", 200), ("b", 100)):
        assert Counter(r["block"] for r in rows if r["source"] == source) == {b: 2 for b in range(count // 2)}
    taken = Counter()
    for n, row in enumerate(sorted((r for r in rows if r["slot"] is not None), key=lambda r: (r["slot"], r["place"])), 1):
        taken[row["source"]] += 1
        assert abs(taken["a"] - n * 2 / 3) < 2


def test_preferences_share_one_prompt(spark):
    turn = lambda role, text: {"role": role, "text": text}
    # Made-up chat turns.
    first, reply, more = turn("user", "Hi"), turn("assistant", "Hello"), turn("user", "Bye<|im_end|>")
    rows = [(1, [first, reply], [first, turn("assistant", None)]), (2, [first, reply, more], [first, reply]),
            (3, [first], [first]), (4, None, [reply]), (5, [], [])]
    kind = "array<struct<role:string,text:string>>"
    found = {r["pair_id"]: r for r in preferences.format_preferences(
        spark.createDataFrame(rows, f"pair_id long, chosen {kind}, rejected {kind}")).collect()}
    assert [found[i]["shared_turns"] for i in range(1, 6)] == [1, 2, 1, 0, 0]
    assert found[1]["prompt"] == "<|im_start|>user\nHi<|im_end|>\n" and found[2]["rejected"] == ""
    (span,) = found[1]["chosen_mask"]
    assert found[1]["chosen"][span["start"]:span["end"]] == "Hello<|im_end|>\n"
    assert found[2]["chosen_mask"] == [] and found[2]["chosen"].count("<|im_end|>") == 1
    assert found[3]["chosen"] == found[3]["rejected"] == ""


def test_digests_of_the_query(spark, tables_dir):
    row = pieces.piece_digests(spark, tables_dir).where(F.col("doc_id") == 5).first()
    text = spark.read.parquet(os.path.join(tables_dir, "documents.parquet")).where("doc_id = 5").first()["text"]
    ids = LIBRARY.encode(text)
    assert row["n_tokens"] == len(ids)
    assert row["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
    assert row["decoded_sha256"] == hashlib.sha256(LIBRARY.decode(ids).encode()).hexdigest()
