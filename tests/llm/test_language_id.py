"""Language identification: held-out accuracy, calibration and odd texts."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from pacehouse.llm import language_id

SCHEMA = "doc_id long, text string, lang string, luck int, language string, score string"


def test_held_out_languages(spark, medium_dir):
    found = language_id.document_languages(spark, medium_dir)
    docs = spark.read.parquet(os.path.join(medium_dir, "documents.parquet"))
    rows = found.join(docs, "doc_id").where(
        F.col("lang").isNotNull() & (F.col("lang_pred") != "und")).toPandas()
    held = rows[rows["held_out"]]
    assert found.count() == docs.count()
    assert (held["lang_pred"] == held["lang"]).mean() > 0.98
    assert held["score"].between(0, 1).all() and held["score"].mean() > 0.95


def test_odd_texts_and_clashing_columns(spark):
    texts = [("the cat sat there", "en"), ("die Katze saß dort", "de")] * 20
    texts += [(None, "en"), ("", "de"), ("123 ?!", "fr"), ("the dog", None)]
    docs = spark.createDataFrame([(n, t, lang, 1, "x", "x") for n, (t, lang) in enumerate(texts)],
                                 SCHEMA)
    model = language_id.train(docs)
    assert model.languages == ["de", "en"]
    extra = docs.limit(0).unionByName(spark.createDataFrame(
        [(n, t, None, None, None, None) for n, t in enumerate(
            [None, "", "1 2", "the cat", "the cat", "Katze", "the cat " * 200_000])], SCHEMA))
    found = {r["doc_id"]: (r["lang_pred"], r["score"])
             for r in language_id.identify_languages(extra, model).collect()}
    assert [found[n][0] for n in range(7)] == ["und", "und", "und", "en", "en", "de", "en"]
    assert found[3] == found[4] and found[0][1] == 0.0


@pytest.mark.parametrize("langs", [[], ["en"]])
def test_too_few_languages_to_tell_apart(spark, langs):
    docs = spark.createDataFrame([(n, "some words", lang, 0, "", "") for n, lang in enumerate(langs)],
                                 SCHEMA)
    model = language_id.train(docs)
    text = spark.createDataFrame([(1, "words")], "doc_id long, text string")
    assert language_id.identify_languages(text, model).first()["lang_pred"] == (langs or ["und"])[0]
    assert language_id.identify_languages(text.limit(0), model).isEmpty()


def test_steps_follow_the_leader():
    """One coordinate, worked by hand: weights stay at zero until the pull exceeds the penalty."""
    leader = language_id.Leader.fresh(2)
    leader.learn(np.array([3]), np.array([1.0]), 0)
    # Both chances are a half at first, so the slopes are -0.5 and 0.5.
    assert np.allclose(leader.pull[3], [-0.5, 0.5]) and np.allclose(leader.square[3], 0.25)
    size = (0.5 - language_id.L1) / (
        (language_id.BETA + 0.5) / language_id.ALPHA + language_id.L2)
    assert np.allclose(leader.weights()[3], [size, -size])
    assert not leader.weights()[4].any()


def test_temperature_matches_how_often_the_model_is_right():
    rng = np.random.default_rng(1)
    right = rng.random(4000) < 0.8
    scores = np.stack([np.full(4000, 10.0), np.zeros(4000)], axis=1)
    heat = language_id.best_temperature(scores, np.where(right, 0, 1))
    assert abs(language_id.chances(scores / heat)[0, 0] - 0.8) < 0.03
