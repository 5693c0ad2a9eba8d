"""Brown class-based bigram model: texts scored by class transitions and word emissions.

Exchange clustering puts every word with some uses into a class; rarer words share units by
their ending, which have classes, too. A word's chance given the word before is then
P(class | class before) * P(word | class).
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from pacehouse.llm.common import per_text, read_table, slices, stored

CLASSES = 48
# Uses from which a word is clustered by itself.
LEAST_USES = 20
# Words that every task can hold. Beyond so many, the least count rises until they fit, and the
# counts of the others are joined in.
MOST_HELD = 2_000_000
# Longer words are joined in too, however frequent, which bounds what a task holds.
HELD_WORD_BYTES = 64
ENDING_UNITS = 256
ENDING_BYTES = 2
# Classes start from exact clustering of the most frequent words and the endings of all others.
FIRST_WORDS = 767
FIRST_SWEEPS = 8
# Sweeps over all words after that; and words whose counts one step of a task compares.
SWEEPS = 3
BLOCK_WORDS = 1024
# Tokens counted at a time.
HELD_TOKENS = 4_000_000
# Added to each count: of a word, and of one further word that stands for all unseen ones.
SMOOTHING = 0.1
# Share of a transition's chance that comes from the next class alone.
BACKOFF = 0.02
# Distinct words that a task gathers before it passes their counts on.
HELD_WORDS = 500_000


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A to Z in lower case."""
    return (text or "").encode().lower().split()


def ending_of(word: bytes) -> int:
    return zlib.crc32(word[-ENDING_BYTES:]) % ENDING_UNITS


def _texts(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[str | None]:
    for batch in batches:
        for part in slices(batch, column):
            yield from part.column(column).to_pylist()


def count_words(texts: DataFrame) -> DataFrame:
    """How often each word occurs in the column `text`."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([w.decode() for w in held], pa.string()),
                 pa.array(held.values(), pa.int64())], ["word", "n"])

        for text in _texts(batches, 0):
            held.update(words_of(text))
            if len(held) > HELD_WORDS:
                yield counted()
                held.clear()
        yield counted()

    return (texts.select("text").mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def least_uses(vocabulary: DataFrame) -> int:
    """The smallest count, LEAST_USES at least, that no more than MOST_HELD words reach.

    It comes from a histogram of the counts in steps of a tenth.
    """
    step = F.floor(F.log("n") / F.log(F.lit(1.1))).cast("int")
    bars = vocabulary.where(F.col("n") >= LEAST_USES).groupBy(step.alias("step")).agg(
        F.count(F.lit(1)).alias("words"), F.min("n").alias("least")).orderBy(F.desc("step"))
    least, held = None, 0
    for bar in bars.collect():  # a few hundred rows at most
        held += bar["words"]
        if held > MOST_HELD:
            break
        least = bar["least"]
    return LEAST_USES if held <= MOST_HELD else least or 1 << 62


@dataclass
class Lexicon:
    """Codes of words: 0 ends a text, then come the held words, then the endings of the others."""

    codes: dict[bytes, int]
    counts: np.ndarray

    @classmethod
    def of(cls, held: pa.Table) -> "Lexicon":
        held = held.sort_by([("n", "descending"), ("word", "ascending")])
        words = [word.encode() for word in held["word"].to_pylist()]
        return cls({word: 1 + n for n, word in enumerate(words)},
                   held["n"].to_numpy().astype(np.int64))

    @property
    def size(self) -> int:
        return 1 + len(self.codes) + ENDING_UNITS

    def encode(self, words: list[bytes]) -> np.ndarray:
        found = np.fromiter(map(self.codes.get, words, repeat(-1)), np.int32, len(words))
        for at in np.flatnonzero(found < 0).tolist():
            found[at] = 1 + len(self.codes) + ending_of(words[at])
        return found

    def first_units(self) -> np.ndarray:
        """For each code its unit in the first clustering, where most words go by their ending."""
        words = [1 + n if n < FIRST_WORDS else 1 + FIRST_WORDS + ending_of(word)
                 for n, word in enumerate(self.codes)]
        return np.array([0, *words, *range(1 + FIRST_WORDS, 1 + FIRST_WORDS + ENDING_UNITS)])


def encoded_texts(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """The codes of each text's words and its end, as 32-bit numbers."""
    shared = texts.sparkSession.sparkContext.broadcast(lexicon)
    return stored(per_text(
        texts.select(F.lit(0), "text"), lambda _, text: [(
            np.append(shared.value.encode(words_of(text)), np.int32(0)).tobytes(),)],
        "codes binary"), "codes")


def _sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Long runs of codes; each starts with an end, as every text follows one."""
    held, size = [], 0
    for batch in batches:
        for codes in batch.column(0).to_pylist():
            held.append(codes)
            size += len(codes) // 4
            if size > HELD_TOKENS:
                yield np.frombuffer(b"".join([bytes(4), *held]), np.int32)
                held, size = [], 0
    if held:
        yield np.frombuffer(b"".join([bytes(4), *held]), np.int32)


def count_transitions(encoded: DataFrame, group_of: np.ndarray, groups: int) -> np.ndarray:
    """How often each group of codes follows each other one."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(groups * groups, np.int64)
        for codes in _sequences(batches):
            steps = group_of[codes]
            pairs += np.bincount(steps[:-1] * groups + steps[1:], minlength=len(pairs))
        used = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(pairs[used])], ["pair", "n"])

    found = encoded.mapInArrow(count, "pair long, n long").groupBy("pair").agg(
        F.sum("n").alias("n")).toArrow()  # at most one row per pair of groups
    pairs = np.zeros(groups * groups)
    pairs[found["pair"].to_numpy()] = found["n"].to_numpy()
    return pairs.reshape(groups, groups)


def _information(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def exchange_classes(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = FIRST_SWEEPS) -> np.ndarray:
    """The class of each unit, by exchange clustering.

    The most frequent units start in classes of their own, all others in the last one. In turn
    each one, the most frequent first, moves to
    the class where the class bigrams explain the text best. It ends when a sweep moves none.
    Class 0 holds the end of a text alone.
    """
    weight = pairs.sum(axis=0) + pairs.sum(axis=1)
    order = [u for u in np.argsort(-weight, kind="stable").tolist() if u and weight[u]]
    member = np.ones(len(pairs), np.int64)
    member[0] = 0
    for n, unit in enumerate(order):
        member[unit] = min(1 + n, classes - 1)
    one_hot = np.eye(classes)[member]
    table = one_hot.T @ pairs @ one_hot
    for _ in range(sweeps):
        moved = 0
        for unit in order:
            old = member[unit]
            after = np.bincount(member, pairs[unit], classes)
            before = np.bincount(member, pairs[:, unit], classes)
            itself = pairs[unit, unit]
            after[old] -= itself
            before[old] -= itself
            table[old] -= after
            table[:, old] -= before
            table[old, old] -= itself
            # What the likelihood gains where the unit's counts join those of each class.
            rows, columns = table.sum(axis=1) + before, table.sum(axis=0) + after
            gain = ((_information(table + after) - _information(table)).sum(axis=1)
                    + (_information(table + before[:, None]) - _information(table)).sum(axis=0))
            corner = np.diag(table)
            gain += (_information(corner + after + before + itself) - _information(corner + after)
                     - _information(corner + before) + _information(corner))
            gain -= _information(rows + after.sum() + itself) - _information(rows)
            gain -= _information(columns + before.sum() + itself) - _information(columns)
            gain[0] = -np.inf
            new = int(gain.argmax())
            member[unit] = new
            table[new] += after
            table[:, new] += before
            table[new, new] += itself
            moved += new != old
        if not moved:
            break
    return member


def transition_chances(table: np.ndarray) -> np.ndarray:
    """log10 chance of each class after each class."""
    alone = (table.sum(axis=0) + SMOOTHING) / (table.sum() + SMOOTHING * len(table))
    after = (table + SMOOTHING * alone) / (table.sum(axis=1, keepdims=True) + SMOOTHING)
    return np.log10((1 - BACKOFF) * after + BACKOFF * alone)


def likelihood(table: np.ndarray) -> float:
    """How well classes explain the text, up to a term that no exchange changes."""
    return float(_information(table).sum() - _information(table.sum(axis=0)).sum()
                 - _information(table.sum(axis=1)).sum())


def exchange_words(encoded: DataFrame, member: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Move each word to the class that explains its neighbours best, all at once.

    Tasks count how often each word stands before and after each class. Counts are dealt out by
    blocks of words, and summed as they arrive, so no task holds more than one block.
    """
    classes = len(table)
    width = 2 * classes
    after = transition_chances(table)
    size = np.log10(table.sum(axis=0) + SMOOTHING)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for codes in _sequences(batches):
            of_class, place = member[codes], codes.astype(np.int64) * width
            cells, counts = np.unique(np.concatenate(
                [place[:-1] + of_class[1:], place[1:] + classes + of_class[:-1]]),
                return_counts=True)
            blocks = cells // (BLOCK_WORDS * width)
            starts = np.flatnonzero(np.diff(blocks, prepend=-1))
            cells = (cells - blocks * BLOCK_WORDS * width).astype(np.int32)
            parts = [(part.tobytes(), n.tobytes()) for part, n in zip(
                np.split(cells, starts[1:]), np.split(counts.astype(np.int32), starts[1:]))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(blocks[starts]), *map(pa.array, zip(*parts))],
                ["block", "cells", "counts"])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for block, parts in groupby(rows, lambda row: row[0]):
            summed = np.zeros(BLOCK_WORDS * width)
            for _, cells, counts in parts:
                summed[np.frombuffer(cells, np.int32)] += np.frombuffer(counts, np.int32)
            following, leading = summed.reshape(BLOCK_WORDS, 2, classes).transpose(1, 0, 2)
            gain = following @ after.T + leading @ after - leading.sum(axis=1)[:, None] * size
            gain[:, 0] = -np.inf
            best = gain.argmax(axis=1).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array([block]), pa.array([best.tobytes()])], ["block", "classes"])

    found = encoded.mapInArrow(count, "block long, cells binary, counts binary").repartition(
        "block").sortWithinPartitions("block").mapInArrow(choose, "block long, classes binary")
    moved = member.copy()
    for row in found.toLocalIterator():  # one number per word
        first = row["block"] * BLOCK_WORDS
        part = moved[first:first + BLOCK_WORDS]
        part[:] = np.frombuffer(row["classes"], np.int64)[:len(part)]
    moved[0] = 0
    return moved


def cluster(encoded: DataFrame, lexicon: Lexicon) -> tuple[np.ndarray, np.ndarray]:
    """The class of each code, and how often each class follows each other one.

    Sweeps end early when they no longer help.
    """
    units = lexicon.first_units()
    pairs = count_transitions(encoded, units, 1 + FIRST_WORDS + ENDING_UNITS)
    member = exchange_classes(pairs)[units]
    table = count_transitions(encoded, member, CLASSES)
    for _ in range(SWEEPS):
        moved = exchange_words(encoded, member, table)
        then = count_transitions(encoded, moved, CLASSES)
        if likelihood(then) <= likelihood(table):
            break
        member, table = moved, then
    return member, table


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """log10 probability of every text under the class model and under word counts alone.

    Both learn from the rows for which `training` holds. `n_tokens` counts a text's words and
    its end, `n_known` those seen in training, `train_tokens` all training tokens. Both treat
    unseen words as one further word (one for each ending, in the class model). NULL counts
    as an empty text, of which only the end is scored. One row per input row, repeated or
    not; other columns are not read.
    """
    texts = docs.select(F.col(text_col).alias("text"), F.col(id_col).alias("doc_id"),
                        F.monotonically_increasing_id().alias("row"))
    learnt = docs.where(training).select(F.col(text_col).alias("text"))
    vocabulary = stored(count_words(learnt), "word-counts")
    ends = learnt.count()
    distinct, known_words = vocabulary.agg(F.count(F.lit(1)), F.sum("n")).first()
    total = ends + (known_words or 0)
    held = (F.col("n") >= least_uses(vocabulary)) & (F.octet_length("word") <= HELD_WORD_BYTES)
    lexicon = Lexicon.of(vocabulary.where(held).toArrow())  # at most MOST_HELD rows
    member, table = cluster(encoded_texts(learnt, lexicon), lexicon)

    ending = F.substring(F.col("word").cast("binary"), -ENDING_BYTES, ENDING_BYTES)
    others = np.zeros((2, ENDING_UNITS))
    for row in vocabulary.where(~held).groupBy((F.crc32(ending) % ENDING_UNITS).alias("unit")).agg(
            F.count(F.lit(1)).alias("words"), F.sum("n").alias("n")).collect():
        others[:, row["unit"]] = row["words"], row["n"]
    after = transition_chances(table)
    seen = np.concatenate([[ends], lexicon.counts, others[1]]) + SMOOTHING
    within = np.log10(seen / np.bincount(member, seen, CLASSES)[member])
    # A rare word's share of its ending; the word's own count is joined in below.
    within[-ENDING_UNITS:] -= np.log10(others[1] + SMOOTHING * (others[0] + 1))
    of_count = np.zeros(lexicon.size)
    of_count[:-ENDING_UNITS] = np.log10(seen[:-ENDING_UNITS])
    of_all = np.log10(total + SMOOTHING * (distinct + (ends > 0) + 1))
    shared = docs.sparkSession.sparkContext.broadcast((lexicon, member, within, of_count))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 0):
                rows = [row for values in zip(*(c.to_pylist() for c in part.columns))
                        for row in one(*values)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names)

    def one(text: str | None, key, row: int) -> Iterator[tuple]:
        lexicon, member, within, of_count = shared.value
        found = words_of(text)
        codes = np.concatenate([[0], lexicon.encode(found), [0]])
        classes = member[codes]
        codes = codes[1:]
        rare = np.flatnonzero(codes > len(lexicon.codes))
        model = after[classes[:-1], classes[1:]].sum() + within[codes].sum()
        base = of_count[codes].sum() - of_all * len(codes)
        # No word holds a blank, so this key finds no partner and no other text.
        yield (row, f" {row}", 0, key, len(codes), len(found) - len(rare) + (ends > 0),
               float(base), float(model))
        for word, times in Counter(found[at] for at in rare.tolist()).items():
            yield row, word.decode(), times, None, 0, 0, 0.0, 0.0

    id_field = texts.schema["doc_id"]
    names = ["row", "word", "times", "doc_id", "n_tokens", "n_known", "base", "model"]
    kinds = [pa.int64(), pa.string(), pa.int64(), to_arrow_type(id_field.dataType), pa.int64(),
             pa.int64(), pa.float64(), pa.float64()]
    parts = texts.mapInArrow(
        score, f"row long, word string, times long, doc_id {id_field.dataType.simpleString()}, "
               "n_tokens long, n_known long, base double, model double")
    # Words that tasks don't hold get their counts here; both scores lack the same term.
    rare = F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)
    return parts.join(vocabulary, "word", "left").groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.when(F.col("n").isNull(), 0).otherwise(F.col("times")))
        .alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        F.sum(F.col("base") + rare).alias("base_score"),
        F.sum(F.col("model") + rare).alias("score")).drop("row")


def held_out(id_col: str = "doc_id") -> Column:
    """A tenth of the documents, by id, from which the model does not learn."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 10 == 0, F.lit(False))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents, learnt from nine tenths of them."""
    scored = score_texts(read_table(spark, folder, "documents"), ~held_out())
    return scored.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")
