"""The language of texts: sparse multinomial logistic regression on character n-grams.

Texts become TF-IDF vectors of hashed n-grams. Weights are learnt with follow-the-regularised-
leader steps under an elastic-net penalty, which leaves most of them at zero. A temperature then
makes the scores honest chances.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pacehouse.llm.common import per_text, read_table, slices, stored
from pacehouse.llm.near_duplicates import scrambled

UNKNOWN = "und"
# Labelled documents of each language that train the model, in expectation.
TRAINING_DOCS = 5_000
# Of these, one in so many is kept back to set the temperature.
CALIBRATION = 5
NGRAMS = (1, 2, 3)
FEATURES = 1 << 16
# Learning rate and its start, and the two parts of the penalty.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.01
# Rounds over the sample, and the tasks that share each of them.
ROUNDS, TASKS = 4, 8
TEMPERATURES = np.geomspace(0.05, 20, 121)


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """(feature, count) of the n-grams of a text in lower case, with a blank at either end."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), "<u4")
    key = np.zeros(len(codes), np.uint64)
    found = []
    for size in range(1, max(NGRAMS) + 1):
        # Characters take 21 bits, so three of them fit one number.
        key = (key[:len(codes) - size + 1] << np.uint64(21)) | codes[size - 1:]
        if size in NGRAMS:
            found.append(scrambled(key + np.uint64(size << 60)) >> np.uint64(48))
    features = np.sort(np.concatenate(found).astype(np.uint16), kind="stable")
    starts = np.flatnonzero(np.concatenate([[True], features[1:] != features[:-1]]))
    return features[starts], np.diff(starts, append=len(features))


def document_counts(texts: DataFrame) -> tuple[int, np.ndarray]:
    """The number of texts and, for each feature, of those that have it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(FEATURES + 1, np.int64)  # the last one counts the texts
        for batch in batches:
            for part in slices(batch, 0):
                for text in part.column(0).to_pylist():
                    held[ngram_counts(text)[0]] += 1
                    held[FEATURES] += 1
        used = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(held[used])], ["feature", "n"])

    rows = texts.select("text").mapInArrow(count, "feature long, n long").groupBy("feature").agg(
        F.sum("n").alias("n")).toArrow()  # at most one row per feature
    found = np.zeros(FEATURES + 1, np.int64)
    found[rows["feature"].to_numpy()] = rows["n"].to_numpy()
    return int(found[FEATURES]), found[:FEATURES]


@dataclass
class Vectors:
    """Turns texts into TF-IDF vectors of length 1."""

    rarity: np.ndarray

    @classmethod
    def of(cls, texts: int, having: np.ndarray) -> "Vectors":
        return cls(np.log((1 + texts) / (1 + having)) + 1)

    def __call__(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        used, counts = ngram_counts(text)
        values = (1 + np.log(counts)) * self.rarity[used]
        return used, values / np.sqrt((values ** 2).sum())


def chances(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


@dataclass
class Leader:
    """State of follow-the-regularised-leader: two numbers per feature and language.

    The last row stands for the constant term, which bears no penalty on its size.
    """

    pull: np.ndarray
    square: np.ndarray

    @classmethod
    def fresh(cls, languages: int) -> "Leader":
        return cls(*np.zeros((2, FEATURES + 1, languages)))

    def weights(self, rows=slice(None)) -> np.ndarray:
        pull, square = self.pull[rows], self.square[rows]
        free = np.sign(pull) * L1 - pull
        return np.where(np.abs(pull) <= L1, 0, free / ((BETA + np.sqrt(square)) / ALPHA + L2))

    def learn(self, features: np.ndarray, values: np.ndarray, language: int) -> None:
        rows, inputs = np.append(features.astype(np.int64), FEATURES), np.append(values, 1.0)
        weights = self.weights(rows)
        wrong = chances(inputs @ weights)
        wrong[language] -= 1
        slope = inputs[:, None] * wrong
        square = self.square[rows]
        raised = square + slope ** 2
        self.pull[rows] += slope - (np.sqrt(raised) - np.sqrt(square)) / ALPHA * weights
        self.square[rows] = raised


def unpacked(row) -> tuple[np.ndarray, np.ndarray]:
    """Features and values of a stored vector."""
    return np.frombuffer(row["features"], np.uint16), np.frombuffer(row["values"], np.float32)


def fit(vectors: DataFrame, languages: int) -> np.ndarray:
    """Weights learnt from the rows (task, luck, features, values, language) of `vectors`.

    In each round every task takes the common state through its share of the rows; the new
    common state is the mean of theirs.
    """
    common = Leader.fresh(languages)
    # The bounded sample is dealt out once; a lost share is dealt again from the stored rows.
    dealt = vectors.repartition(TASKS, "task").persist()
    tasks = dealt.select("task").distinct().count()
    schema = "feature long, pull array<double>, square array<double>"
    for _ in range(ROUNDS):
        start = vectors.sparkSession.sparkContext.broadcast((common.pull, common.square))

        def learn(rows: pa.Table) -> pa.Table:
            own = Leader(*(part.copy() for part in start.value))
            for row in rows.sort_by("luck").to_pylist():
                own.learn(*unpacked(row), row["language"])
            changed = np.flatnonzero((own.square != start.value[1]).any(axis=1))
            return pa.table({"feature": changed, "pull": list(own.pull[changed]),
                             "square": list(own.square[changed])})

        found = dealt.groupBy("task").applyInArrow(learn, schema).toArrow()
        at = found["feature"].to_numpy()
        for name, state in (("pull", common.pull), ("square", common.square)):
            new = found[name].combine_chunks().flatten().to_numpy().reshape(len(at), languages)
            np.add.at(state, at, (new - start.value[name == "square"][at]) / tasks)
        start.unpersist()
    dealt.unpersist()
    return common.weights()


@dataclass
class Model:
    """Languages with their weights per feature; no language if there was nothing to learn from."""

    languages: list[str]
    vectors: Vectors
    weights: np.ndarray
    temperature: float = 1.0

    def scores(self, features: np.ndarray, values: np.ndarray) -> np.ndarray:
        return values @ self.weights[features] + self.weights[FEATURES]

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.languages or not has_letter(text):
            return UNKNOWN, 0.0
        sure = chances(self.scores(*self.vectors(text)) / self.temperature)
        best = int(sure.argmax())
        return self.languages[best], float(sure[best])


def best_temperature(scores: np.ndarray, languages: np.ndarray) -> float:
    """The temperature under which the right languages are likeliest."""
    rows = np.arange(len(scores))
    return float(min(TEMPERATURES, key=lambda heat: -np.log(
        chances(scores / heat)[rows, languages] + 1e-300).sum()))


def train(docs: DataFrame, training_docs: int = TRAINING_DOCS, id_col: str = "doc_id",
          text_col: str = "text", lang_col: str = "lang") -> Model:
    """Learn from the documents that have a language and a letter.

    How rare each n-gram is comes from all of them, the weights from about `training_docs` of
    each language, chosen by a hash. A fifth of these only set the temperature.
    """
    known = docs.where(F.col(text_col).rlike(r"\p{L}") & F.col(lang_col).isNotNull()).select(
        F.col(text_col).alias("text"), F.col(lang_col).alias("lang"),
        F.xxhash64(F.lit("language"), id_col).alias("luck"))
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    names = sorted(counts)
    vectors = Vectors.of(*document_counts(known))
    model = Model(names, vectors, np.zeros((FEATURES + 1, len(names))))
    if len(names) < 2:
        return model

    spark = docs.sparkSession
    shares = spark.createDataFrame(
        [(name, n, min(1.0, training_docs / counts[name])) for n, name in enumerate(names)],
        "lang string, language int, share double")
    chosen = known.join(F.broadcast(shares), "lang").where(
        F.pmod("luck", F.lit(1 << 20)) / F.lit(1 << 20) < F.col("share"))

    def vector(key: tuple, text: str) -> Iterator[tuple]:
        features, values = vectors(text)
        yield key["luck"], key["language"], features.tobytes(), values.astype(np.float32).tobytes()

    sample = stored(per_text(
        chosen.select(F.struct("luck", "language"), "text"), vector,
        "luck long, language int, features binary, values binary"), "language-sample")
    part = F.shiftright("luck", 20)
    learnt = sample.where(F.pmod(part, F.lit(CALIBRATION)) != 0).withColumn(
        "task", F.pmod(F.shiftright("luck", 30), F.lit(TASKS)))
    model.weights = fit(learnt, len(names))

    kept_back = sample.where(F.pmod(part, F.lit(CALIBRATION)) == 0)
    rows = [(row["language"], model.scores(*unpacked(row)))
            for row in kept_back.toLocalIterator()]
    if rows:
        model.temperature = best_temperature(np.array([scores for _, scores in rows]),
                                             np.array([language for language, _ in rows]))
    return model


def identify_languages(docs: DataFrame, model: Model, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """(doc_id, lang_pred, score) of each text: its likeliest language and the chance of it.

    Only the text counts. NULL texts and those without a letter get `und` and the score 0, as do
    all if the model knows no language. One row per input row; other columns are not read.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return per_text(texts, lambda key, text: [(key, *shared.value.predict(text))],
                    f"doc_id {id_type}, lang_pred string, score double")


def held_out(id_col: str = "doc_id") -> Column:
    """A quarter of the documents, by id, from which the model does not learn."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of all documents, learnt from three quarters of them."""
    docs = read_table(spark, folder, "documents")
    found = identify_languages(docs, train(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
