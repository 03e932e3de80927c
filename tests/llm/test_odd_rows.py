"""Every operator keeps its promises on nulls, empty and very long texts, repeated rows and empty tables."""

import numpy as np
import pytest

from chemsift.llm import boilerplate, language, mixing, pieces, quality, simhash, toxicity, versions

LABELLED = [(i % 2, ("good words here " if i % 2 else "BAD!! ") * (i % 5 + 1)) for i in range(40)]


def operators():
    return {
        "pieces": lambda d: pieces.encode_texts(d, pieces.read_model()),
        "simhash": simhash.near_duplicates,
        "boilerplate": boilerplate.remove_boilerplate,
        "mixing": mixing.mix,
        "versions": versions.compare_with_edits,
        "language": lambda d: language.identify(d, language.train_on(d)),
        "quality": lambda d: quality.score_quality(d, quality.train(LABELLED)),
        "toxicity": lambda d: toxicity.score_toxicity(d, toxicity.train(LABELLED)),
    }


@pytest.mark.parametrize("name", list(operators()))
def test_every_row_has_a_result(name, odd_docs):
    found = operators()[name](odd_docs).toPandas()
    expected = [1, 2, 2, 3, 4, 5, 6, 7, 8]
    assert sorted(found.doc_id.dropna()) == expected and found.doc_id.isna().sum() == 1


@pytest.mark.parametrize("name", list(operators()))
def test_an_empty_table_gives_an_empty_result(name, make_docs):
    assert operators()[name](make_docs([])).count() == 0


def test_results_for_texts_without_words(odd_docs):
    empty = [3, 4]
    ids = pieces.encode_texts(odd_docs, pieces.read_model()).toPandas().set_index("doc_id")
    assert all(len(ids.ids[i]) == 0 and ids.decoded[i] == "" for i in empty)
    prints = simhash.near_duplicates(odd_docs).toPandas().dropna().drop_duplicates().set_index("doc_id")
    assert all(prints.fp[i] == 0 and prints.component_id[i] == 3 for i in (3, 4, 5))
    names = language.identify(odd_docs, language.train_on(odd_docs)).toPandas().dropna().drop_duplicates().set_index("doc_id")
    assert all(names.language[i] == "und" and names.cosine[i] == 0 for i in (3, 4, 5))


def test_pipeline_stages_keep_the_columns(odd_docs):
    labels = odd_docs.sparkSession.createDataFrame([(1, 0), (7, 1)], "doc_id long, toxic int")
    for stage in (lambda d: toxicity.drop_toxic(d, labels, 1.1), boilerplate.drop_boilerplate, mixing.in_mixed_order):
        found = stage(odd_docs)
        assert found.columns == odd_docs.columns and found.count() == odd_docs.count()
    kept = simhash.keep_one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns
    # 2 repeats 1, and 4 and 5 are as empty as 3; the row without an id stays.
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 3, 6, 7, 8]
    assert np.isfinite(toxicity.train([]).score(["", "a"])).all() and np.isfinite(quality.train([]).score(["", "a"])).all()
