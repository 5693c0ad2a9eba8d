"""Toxicity scores from a factorization machine over hashed terms."""

from __future__ import annotations

import math
import zlib
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacehouse.llm.common import per_text, plain_words, read_table, stored

# Labelled documents that train the model, in expectation.
TRAINING_DOCS = 20_000
# The model knows the terms whose toxic share is so many standard deviations from chance, so it
# learns more terms from a larger sample.
LEAST_STRAY = 3.0
# Documents of the sample that must hold a term.
LEAST_DOCS = 5
FACTORS = 4
TRAINING_TASKS = 8
PREFIX_BYTES = 5
TOXIC_FROM = 0.7


def terms(text: str) -> set[int]:
    """Hashes of a text's words and of the first letters of its longer words."""
    words = set(plain_words(text))
    starts = {w[:PREFIX_BYTES] for w in words if len(w) > PREFIX_BYTES}
    return {*map(zlib.crc32, words), *(zlib.crc32(s, 1) for s in starts)}


@dataclass
class Model:
    """Intercept, weights and factors of the known terms, by position in `places`."""

    places: dict[int, int]
    intercept: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, text: str) -> float:
        found = [self.places[t] for t in self.places.keys() & terms(text)]
        linear = self.intercept + self.weights[found].sum()
        v = self.factors[found]
        pairs = 0.5 * ((v.sum(axis=0) ** 2).sum() - (v ** 2).sum())
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, linear + pairs))))


def telling_terms(sample: DataFrame, clean: int, toxic: int) -> list[int]:
    """The terms whose presence says something about the label, most telling first."""
    counted = per_text(sample.select("label", "text"),
                       lambda label, text: ((t, label) for t in terms(text)),
                       "term long, label int")
    by_term = counted.groupBy("term").agg(
        F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("n")).where(
        F.col("n") >= LEAST_DOCS)
    # How far the toxic documents with a term stray from chance, in standard deviations.
    share = toxic / (clean + toxic)
    stray = F.abs(F.col("toxic") - F.col("n") * share) / F.sqrt(
        F.col("n") * share * (1 - share))
    # The sample is bounded, and so are its terms.
    return [r["term"] for r in by_term.where(stray >= LEAST_STRAY).orderBy(
        stray.desc(), "term").collect()]


def train(docs: DataFrame, labels: DataFrame, training_docs: int = TRAINING_DOCS,
          id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> Model:
    """Fit the machine on about `training_docs` labelled documents, chosen by a hash.

    Rows without a label or text are left out. If the labels are all alike, the model
    gives every text their smoothed share.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).select(
        F.col(id_col).alias("_labelled"), F.col(label_col).cast("int").alias("label"))
    luck = F.pmod(F.xxhash64(F.lit("toxicity"), "_labelled"), F.lit(1 << 20)) / F.lit(1 << 20)
    chosen = known.where(luck < training_docs / max(1, known.count()))
    texts = docs.where(F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("_labelled"), F.col(text_col).alias("text"))
    sample = stored(texts.join(F.broadcast(chosen), "_labelled").select("label", "text"),
                    "toxicity-sample")
    counts = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    clean, toxic = counts.get(0, 0), counts.get(1, 0)
    places = ({t: n for n, t in enumerate(telling_terms(sample, clean, toxic))}
              if clean and toxic else {})
    if not places:
        share = (toxic + 1) / (clean + toxic + 2)
        return Model({}, math.log(share / (1 - share)), np.zeros(1), np.zeros((1, FACTORS)))

    rows = per_text(sample, lambda label, text: [
        (float(label), [str(t) for t in places.keys() & terms(text)])],
        "label double, terms array<string>")
    known_terms = CountVectorizerModel.from_vocabulary(
        [str(t) for t in places], inputCol="terms", outputCol="features")
    machine = FMClassifier(factorSize=FACTORS, stepSize=0.1, maxIter=60, regParam=0.001, seed=7)
    # The sample is small by its bound, and each step of the fit is one short job over it.
    vectors = known_terms.transform(rows).select("label", "features").coalesce(
        TRAINING_TASKS).persist()
    fitted = machine.fit(vectors)
    vectors.unpersist()
    return Model(places, fitted.intercept, fitted.linear.toArray(), fitted.factors.toArray())


def score_toxicity(docs: DataFrame, model: Model, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Chance that each text is toxic, and whether it reaches TOXIC_FROM.

    Only the text counts. NULL counts as an empty text, which gets the score of a text
    without a known term. One row per input row; other columns are not read.
    """
    def judge(key, text):
        score = model.score(text)
        yield key, score, int(score >= TOXIC_FROM)

    texts = docs.select(F.col(id_col).alias("doc_id"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return per_text(texts, judge, f"doc_id {id_type}, score double, predicted int")


def held_out(id_col: str = "doc_id") -> F.Column:
    """A third of the documents, by id, whose labels the model never sees."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learnt from two thirds of the labels."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(~held_out())
    scored = score_toxicity(docs, train(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")
