"""Spelling variants: words one letter apart, each led back to a far more common form.

Every edit of every word is tried against Bloom filters of the vocabulary. Only edits that the
filters let pass are joined with the vocabulary itself, which removes the false ones.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacehouse.llm.common import slices, stored
from pacehouse.llm.near_duplicates import scrambled

LETTERS = "A-Za-zÀ-ÿ"
LEAST_LETTERS = 6
LEAST_COUNT = 5
# A form is so many times as frequent as its variant.
FORM_RATIO = 5
# Distinct words that a task gathers before it passes their counts on.
HELD_WORDS = 500_000

# A filter has one block of 64 bits for so many words, and each word sets BITS of them.
WORDS_PER_BLOCK = 4
BITS = 5
# The least blocks of one length, so that lone long words rarely let a false edit pass.
LEAST_BLOCKS = 1024
# Blocks sent to the executors at a time, 64 MB; larger vocabularies take several passes.
PASS_BLOCKS = 8 << 20
# Edits that a task tries at a time.
EDITS = 1 << 20
# An odd number, so that it has an inverse among 64-bit numbers.
BASE = 0x9E3779B97F4A7C15


def count_runs(docs: DataFrame, text_col: str = "text",
               least_letters: int = LEAST_LETTERS) -> DataFrame:
    """How often each run of letters occurs, with A to Z in lower case, as (word, n)."""
    run = re.compile(f"[{LETTERS}]{{{least_letters},}}")

    def counted(held: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())],
            ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()
        for batch in batches:
            for part in slices(batch, 0):
                for text in part.column(0).to_pylist():
                    # In UTF-8, bytes.lower changes A to Z alone.
                    held.update(run.findall((text or b"").lower().decode()))
                    if len(held) > HELD_WORDS:
                        yield counted(held)
                        held.clear()
        yield counted(held)

    return docs.select(F.col(text_col).cast("binary")).mapInArrow(
        count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def letter_values(letters: np.ndarray) -> np.ndarray:
    return scrambled(letters.astype(np.uint64) + np.uint64(BASE))


def powers(base: int, count: int) -> np.ndarray:
    return np.multiply.accumulate(np.array([1, *[base] * count], np.uint64))


def word_hashes(letters: np.ndarray) -> np.ndarray:
    """One number per row of letters: a polynomial, so that an edit changes one term of it."""
    return (letter_values(letters) * powers(BASE, letters.shape[1] - 1)).sum(
        axis=1, dtype=np.uint64)


def by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(positions, letters) of the words of each length, one row of letters per word."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths).tolist():
        at = np.flatnonzero(lengths == length)
        joined = "".join(words[n] for n in at.tolist()).encode("utf-32-le")
        yield at, np.frombuffer(joined, "<u4").reshape(len(at), length)


@dataclass
class Shards:
    """Where the filter of each word length lies in one row of blocks."""

    first: dict[int, int]
    blocks: dict[int, int]

    @classmethod
    def of(cls, words: dict[int, int]) -> "Shards":
        blocks = {length: max(LEAST_BLOCKS, n // WORDS_PER_BLOCK) for length, n in words.items()}
        ends = np.cumsum([0, *blocks.values()]).tolist()
        return cls(dict(zip(blocks, ends)), blocks)

    def place(self, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The block of each word and the bits that it sets there."""
        mixed = scrambled(hashes)
        block = (mixed % np.uint64(self.blocks[length])).astype(np.int64) + self.first[length]
        mixed, bits = scrambled(mixed), np.zeros(len(mixed), np.uint64)
        for n in range(BITS):
            bits |= np.uint64(1) << ((mixed >> np.uint64(6 * n)) & np.uint64(63))
        return block, bits


def filter_blocks(vocabulary: DataFrame, shards: Shards, first: int, end: int) -> np.ndarray:
    """The blocks from `first` to before `end`, with the bits of all words set."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, letters in by_length(batch.column(0).to_pylist()):
                block, bits = shards.place(word_hashes(letters), letters.shape[1])
                here = (block >= first) & (block < end)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(block[here]), pa.array(bits[here].view(np.int64))], ["block", "bits"])

    found = vocabulary.select("word").mapInArrow(place, "block long, bits long").groupBy(
        "block").agg(F.bit_or("bits").alias("bits")).toArrow()  # at most PASS_BLOCKS rows
    blocks = np.zeros(end - first, np.uint64)
    blocks[found["block"].to_numpy() - first] = found["bits"].to_numpy().view(np.uint64)
    return blocks


def edited(letters: np.ndarray, alphabet: np.ndarray) -> Iterator[tuple]:
    """(word numbers, hashes, place, new letters or None) of the edits of words of one length.

    A letter is left out, or replaced by a later one of the alphabet. Each two words that are
    one edit apart are thus found from one of them, and once only.
    """
    count, length = letters.shape
    value, power = letter_values(letters), powers(BASE, length)
    terms = value * power[:-1]
    whole = terms.sum(axis=1, dtype=np.uint64)
    before = np.zeros(count, np.uint64)
    new_values = letter_values(alphabet)
    inverse = np.uint64(pow(BASE, -1, 1 << 64))
    for at in range(length):
        # Of equal letters in a row, only the first is left out.
        fresh = np.flatnonzero(letters[:, at] != letters[:, at - 1]) if at else np.arange(count)
        after = (whole - before - terms[:, at]) * inverse
        yield fresh, (before + after)[fresh], at, None
        rows, columns = np.nonzero(alphabet > letters[:, at, None])
        hashes = whole[rows] + (new_values[columns] - value[rows, at]) * power[at]
        yield rows, hashes, at, alphabet[columns]
        before = before + terms[:, at]


def likely_neighbours(vocabulary: DataFrame) -> DataFrame:
    """(word, n, other) for each edit of a word that the filters take for a word, too."""
    spark = vocabulary.sparkSession
    lengths = {r["length"]: r["count"] for r in vocabulary.groupBy(
        F.length("word").alias("length")).count().collect()}
    shards = Shards.of(lengths)
    letters = vocabulary.select(F.explode(F.array_distinct(F.split("word", ""))).alias("letter"))
    alphabet = np.array(sorted(ord(r["letter"]) for r in letters.distinct().collect()
                               if r["letter"]), np.uint32)
    total = sum(shards.blocks.values())
    found = spark.createDataFrame([], "word string, n long, other string")
    for first in range(0, total, PASS_BLOCKS):
        end = min(total, first + PASS_BLOCKS)
        blocks = spark.sparkContext.broadcast(filter_blocks(vocabulary, shards, first, end))
        found = found.union(vocabulary.mapInArrow(
            _prober(shards, alphabet, blocks, first, end), found.schema))
    return found


def _prober(shards: Shards, alphabet: np.ndarray, blocks, first: int, end: int):
    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = blocks.value
        step = max(1, EDITS // max(1, len(alphabet)))
        for batch in batches:
            for at, letters in by_length(batch.column(0).to_pylist()):
                for start in range(0, len(at), step):
                    found = list(passed(letters[start:start + step], known))
                    rows = at[start + np.array([row for row, _ in found], np.int64)]
                    others = pa.array([other for _, other in found], pa.string())
                    yield pa.RecordBatch.from_arrays(
                        [*batch.take(pa.array(rows)).columns, others], ["word", "n", "other"])

    def passed(letters: np.ndarray, known: np.ndarray) -> Iterator[tuple[int, str]]:
        """(word number, edited word) of the edits that pass the filters of this round."""
        length = letters.shape[1]
        for rows, hashes, at, new in edited(letters, alphabet):
            if (size := length - (new is None)) not in shards.blocks:
                continue
            block, bits = shards.place(hashes, size)
            here = np.flatnonzero((block >= first) & (block < end))
            here = here[known[block[here] - first] & bits[here] == bits[here]]
            for n in here.tolist():
                word = letters[rows[n]]
                kept = np.delete(word, at) if new is None else word.copy()
                if new is not None:
                    kept[at] = new[n]
                yield int(rows[n]), kept.astype("<u4").tobytes().decode("utf-32-le")

    return probe


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for each (word, form): where its forms lead in the end.

    Each round a word takes the form of its form, so chains shorten by half.
    """
    now = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = now.select(F.col("word").alias("root"), F.col("root").alias("further"))
        then = stored(now.join(further, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"),
            F.col("further").isNotNull().alias("moved")), "roots")
        now = then.drop("moved")
        if then.where("moved").isEmpty():
            return now


def spelling_variants(docs: DataFrame, text_col: str = "text", least_letters: int = LEAST_LETTERS,
                      least_count: int = LEAST_COUNT, ratio: int = FORM_RATIO) -> DataFrame:
    """One row (word, form, root, n, n_near, form_n) per word of the texts.

    Words are runs of Latin letters with A to Z in lower case, of `least_letters` or more,
    that occur at least `least_count` times (`n`). Two are near if one letter is inserted, deleted
    or replaced between them; `n_near` counts a word's near words. Its `form` is the near
    word with the largest count (of equals, the first in code-point order), if that is at least
    `ratio` times the word's own; else NULL. `root` is where the forms lead in the end, or the
    word itself. NULL texts hold no word, and a table without words gives no rows.
    """
    counted = count_runs(docs, text_col, least_letters).where(F.col("n") >= least_count)
    # Trying the edits takes far longer than reading the words, so these are dealt to all tasks.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    vocabulary = stored(counted.repartition(tasks, "word"), "words")
    likely = likely_neighbours(vocabulary)
    others = vocabulary.select(F.col("word").alias("other"), F.col("n").alias("other_n"))
    near = stored(likely.join(others, "other"), "near-words")
    both = near.select("word", "other", F.col("other_n").alias("n")).union(
        near.select("other", "word", "n"))
    best = both.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("n"), "other")).alias("best"))
    is_form = -F.col("best.col1") >= ratio * F.col("n")
    words = stored(vocabulary.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("best.other")).alias("form"),
        F.when(is_form, -F.col("best.col1")).alias("form_n")), "forms")
    return words.join(last_forms(words.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
