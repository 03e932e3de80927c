"""Whole-table checks against plain-Python restatements of the rules (sf0.01 tables)."""

import hashlib
import os
import re
import struct

from chemsift.plans import catalog, compounds

TOKEN = re.compile(r"\[[^\]]+\]|Br|Cl|[BCNOPSFI]|[bcnops]|%[0-9]{2}|[0-9]|[-=#$:/\\.()]")
RING = re.compile(r"^(%[0-9]{2}|[0-9])$")


def _tokens(smiles):
    core = smiles.split(" ", 1)[0]
    toks = TOKEN.findall(core)
    return core, toks


def _valid(smiles, symbols):
    if smiles is None:
        return False
    core, toks = _tokens(smiles)
    if not core or "".join(toks) != core:
        return False
    depth = 0
    for t in toks:
        depth += (t == "(") - (t == ")")
        if depth < 0:
            return False
    if depth != 0 or toks[0] == "(":
        return False
    if any(a == "(" and b == ")" for a, b in zip(toks, toks[1:])):
        return False
    rings = [t for t in toks if RING.match(t)]
    if any(rings.count(r) % 2 for r in set(rings)):
        return False
    for t in toks:
        if t.startswith("["):
            m2 = re.match(r"^\[[0-9]*([A-Za-z][a-z])", t)
            m1 = re.match(r"^\[[0-9]*([A-Za-z])", t)
            if m2 and m2.group(1) in symbols:
                continue
            if not (m1 and m1.group(1) in symbols):
                return False
    return True


def test_syntax_check_matches_the_rules(spark, tables_dir):
    vals = spark.read.parquet(os.path.join(tables_dir, "element_valences.parquet")).collect()
    symbols = {r["symbol"] for r in vals} | {r["aromatic_symbol"] for r in vals if r["aromatic_symbol"]}
    got = {r["smiles"]: r["valid"] for r in catalog.smiles_syntax_check(spark, tables_dir).collect()}
    listing = spark.read.parquet(os.path.join(tables_dir, "catalog_listing.parquet")).select("smiles")
    texts = {r[0] for r in listing.distinct().collect()}
    assert set(got) == texts
    wrong = [s for s in texts if got[s] != _valid(s, symbols)]
    assert wrong == []


def _words_from_positions(positions):
    words = [0] * 16
    for b in positions:
        words[b // 64] |= 1 << (b % 64)
    return [w - (1 << 64) if w >= 1 << 63 else w for w in words]


def test_token_fold_matches_md5_of_tokens(spark, tables_dir):
    got = {r["db_index"]: (r["fp"], r["n_on"]) for r in compounds.fold_token_bits(spark, tables_dir).collect()}
    store = spark.read.parquet(os.path.join(tables_dir, "compound_store.parquet")).select("db_index", "smiles")
    for row in store.collect():
        s = row["smiles"]
        expected = None
        if s:
            core, toks = _tokens(s)
            if core and "".join(toks) == core:
                bits_ = {int(hashlib.md5(t.encode()).hexdigest()[:8], 16) % 1024 for t in toks}
                expected = (_words_from_positions(bits_), len(bits_))
        fp, n_on = got[row["db_index"]]
        assert (None if fp is None else (list(fp), n_on)) == expected, row


def test_decode_matches_struct_unpack(spark, tables_dir):
    got = {r["db_index"]: r for r in compounds.decode_fingerprints(spark, tables_dir).collect()}
    store = spark.read.parquet(os.path.join(tables_dir, "compound_store.parquet")).select("db_index", "fingerprints")
    for row in store.collect():
        b = row["fingerprints"]
        out = got[row["db_index"]]
        if b is None or len(b) != 128:
            assert out["fp"] is None and out["n_on"] is None
        else:
            words = list(struct.unpack(">16q", b))
            assert out["fp"] == words
            assert out["n_on"] == sum(bin(w & ((1 << 64) - 1)).count("1") for w in words)


def test_custom_featurizer_over_the_store(spark, tables_dir):
    got = {r["db_index"]: r["fp"] for r in compounds.custom_featurizer(spark, tables_dir).collect()}
    sql = {r["db_index"]: r["fingerprint"] for r in compounds.sql_fingerprint(spark, tables_dir).collect()}
    store = spark.read.parquet(os.path.join(tables_dir, "compound_store.parquet")).select("db_index", "smiles")
    for row in store.collect():
        s = row["smiles"]
        if not s:
            assert got[row["db_index"]] is None and sql[row["db_index"]] is None
            continue
        words = _words_from_positions({ord(c) % 1024 for c in s})
        assert list(got[row["db_index"]]) == words
        assert sql[row["db_index"]] == struct.pack(">16q", *words)
