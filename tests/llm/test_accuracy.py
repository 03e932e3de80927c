"""Held-out accuracy of the trained operators."""

import os

import pytest
from pyspark.sql import functions as F

from chemsift.llm import language, quality, toxicity
from chemsift.llm.texts import in_fold


@pytest.fixture(scope="module")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def _held_out(spark, found, folder, label):
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col(label).alias("truth"))
    return found.where("held_out").join(labels, "doc_id").toPandas()


def test_languages(spark, tables_dir):
    found = language.document_languages(spark, tables_dir).where("held_out")
    truth = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "lang")
    rows = found.join(truth, "doc_id").toPandas()
    assert (rows.lang == rows.lang_pred).mean() > 0.97 and rows.score.between(0, 1).all()


def test_a_rare_language_is_learnt(make_docs):
    rows = [(i, f"the cat and the dog {i}", "en", "a") for i in range(3000)]
    rows += [(3000 + i, f"kissa ja koira {i}", "fi", "a") for i in range(5)]
    model = language.train_on(make_docs(rows), rows=20)
    assert model.languages == ["en", "fi"] and model.predict(["koira ja kissa"])[0] == ["fi"]


def test_quality(spark, large_dir):
    rows = _held_out(spark, quality.quality_scores(spark, large_dir), large_dir, "quality")
    assert (rows.predicted == rows.truth).mean() > 0.93


def test_toxicity(spark, large_dir):
    rows = _held_out(spark, toxicity.toxicity_scores(spark, large_dir), large_dir, "toxic")
    flagged = rows[rows.predicted == 1]
    assert flagged.truth.mean() > 0.95 and len(flagged) > 0.7 * rows.truth.sum()


def test_ordinary_text_does_not_hide_toxic_text(spark, large_dir):
    docs, labels = (spark.read.parquet(f"{large_dir}/{name}.parquet") for name in ("documents", "labels"))
    model = toxicity.train_on(docs, labels.where(~in_fold("doc_id", 3, 1)))
    rows = docs.join(labels, "doc_id").where(in_fold("doc_id", 3, 1) & F.col("text").isNotNull()).orderBy("doc_id").toPandas()
    ordinary = " ".join(rows[(rows.toxic == 0) & (rows.lang == "en")].text).split()
    toxic = rows[rows.toxic == 1].text
    flagged = toxic[model.score(toxic) >= toxicity.TOXIC_FROM]
    longer = [" ".join([*ordinary[1000 * i:1000 * i + 1000], text]) for i, text in enumerate(flagged)]
    assert len(flagged) > 50 and (model.score(longer) >= toxicity.TOXIC_FROM).mean() > 0.9
