"""Benchmark passages in training text: rare seeds find them, local alignment scores them."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacehouse.llm.common import per_text, plain_words, read_table, slices, without_ids

# A seed is this many words in a row.
SEED_WORDS = 3
# A seed is rare if chance would put it at no more than one place in so many.
RARE_ODDS = 1e7
# Each item keeps at least so many of its rarest seeds.
LEAST_SEEDS = 5
# Items with fewer words than this count only if copied literally and whole,
LEAST_ITEM_WORDS = 8
# and if chance would line up their words less often than this in all documents together.
MOST_BY_CHANCE = 0.1
# Alignment: what a word that agrees, differs, or is missing adds.
MATCH, MISMATCH, GAP = 1.0, -0.5, -0.5
# Share of the item's own best score from which a document holds a copy of it.
LEAST_SCORE = 0.5
# Score from which a document holds a copy, however small a share of a long item it is.
LONG_COPY = 30.0
# Characters of benchmark text that are sent to the executors at a time.
BLOCK_CHARS = 4_000_000

# Characters of scripts that put no blanks between words, and their punctuation.
SOLID = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005\u3040-\u30ff\u31f0-\u31ff"
                   "\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]")
MARKS = re.compile("[\u3001-\u3003\u3008-\u301f\uff01-\uff0f\uff1a-\uff20\uff5b-\uff65]")


def split_words(text: str) -> list[bytes]:
    """Plain words; in scripts without blanks, each character is a word."""
    if not text.isascii():
        text = SOLID.sub(r" \g<0> ", MARKS.sub(" ", text))
    return plain_words(text)


def is_short(words: list[bytes]) -> bool:
    """Whether an item is short; two characters of a script without blanks make one word."""
    single = sum(SOLID.fullmatch(word.decode()) is not None for word in words)
    return len(words) - single // 2 < LEAST_ITEM_WORDS


class Items:
    """Benchmark items as word numbers; number -1 stands for every word they lack."""

    def __init__(self, rows: list[tuple]):
        split = {key: split_words(text) for key, text in rows}
        short = {key: words for key, words in split.items() if words and is_short(words)}
        self.numbers = {w: n for n, w in enumerate(dict.fromkeys(
            w for words in split.values() for w in words))}
        long = {key: words for key, words in split.items() if words and key not in short}
        self.keys = [*long, *short]
        self.words = [self.encode(words) for words in long.values()]
        # Short items by their number of words and then by their word numbers.
        self.phrases: dict[int, dict[bytes, list[int]]] = defaultdict(lambda: defaultdict(list))
        for item, words in enumerate(short.values(), len(long)):
            self.phrases[len(words)][self.encode(words).tobytes()].append(item)
        self.phrases = {size: dict(known) for size, known in self.phrases.items()}
        self.phrase_windows: dict[int, np.ndarray] = {}
        self.seeds: np.ndarray = np.empty(0, np.int64)
        self.places: dict[int, list[tuple[int, int]]] = {}

    def encode(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.numbers.get, words, repeat(-1)), np.int64, len(words))

    def windows(self, codes: np.ndarray, size: int = SEED_WORDS) -> np.ndarray:
        """One number per run of `size` words; -1 if it has a word no item has."""
        parts = [codes[n:len(codes) - size + 1 + n] for n in range(size)]
        key = np.zeros(len(parts[0]), np.int64)
        for part in parts:
            key = key * (len(self.numbers) + 1) + part
        return np.where(np.minimum.reduce(parts) < 0, -1, key)

    def choose_phrases(self, chance: np.ndarray, words: float) -> None:
        """Keep the short items that chance alone would hardly put into so many words."""
        rare = {size: {codes: found for codes, found in known.items() if words * np.prod(
            chance[np.frombuffer(codes, np.int64)]) < MOST_BY_CHANCE}
                for size, known in self.phrases.items()}
        self.phrases = {size: known for size, known in rare.items() if known}
        self.phrase_windows = {
            size: np.concatenate([self.windows(np.frombuffer(codes, np.int64), size)
                                  for codes in known]) for size, known in self.phrases.items()}

    def choose_seeds(self, chance: np.ndarray) -> None:
        """Keep the rare seeds, judged by how often chance would line up their words."""
        places = defaultdict(list)
        for item, codes in enumerate(self.words):
            log = np.log(chance[codes])
            odds = sum(log[n:len(log) - SEED_WORDS + 1 + n] for n in range(SEED_WORDS))
            keep = odds <= -np.log(RARE_ODDS)
            keep[np.argsort(odds, kind="stable")[:LEAST_SEEDS]] = True
            for at in np.flatnonzero(keep).tolist():
                places[int(self.windows(codes)[at])].append((item, at))
        self.places = dict(places)
        self.seeds = np.array(sorted(places), np.int64)


def align(item: np.ndarray, text: np.ndarray) -> tuple[float, int]:
    """Smith-Waterman: the best local alignment's score and where in `text` it ends."""
    steps = GAP * np.arange(len(text) + 1)
    row, best, end = np.zeros(len(text) + 1), 0.0, 0
    for word in item.tolist():
        fresh = np.maximum(row + GAP, 0)
        fresh[1:] = np.maximum(fresh[1:], row[:-1] + np.where(text == word, MATCH, MISMATCH))
        # Gaps along the text: the best earlier cell, less one gap for each step since.
        row = np.maximum.accumulate(fresh - steps) + steps
        if row.max() > best:
            best, end = float(row.max()), int(row.argmax())
    return best, end


def phrases(codes: np.ndarray, items: Items) -> Iterator[tuple[int, float, int, int]]:
    """(item, score, first word, end word) of the first literal copy of each short item."""
    for size, known in items.phrases.items():
        if len(codes) < size:
            continue
        first: dict[int, int] = {}
        hits = np.isin(items.windows(codes, size), items.phrase_windows[size])
        for at in np.flatnonzero(hits).tolist():
            for item in known.get(codes[at:at + size].tobytes(), ()):
                first.setdefault(item, at)
        yield from ((item, 1.0, at, at + size) for item, at in first.items())


def passages(codes: np.ndarray, items: Items) -> Iterator[tuple[int, float, int, int]]:
    """(item, score, first word, end word) of the best copy of each item in a text."""
    yield from phrases(codes, items)
    if len(codes) < SEED_WORDS or not len(items.seeds):
        return
    windows = items.windows(codes)
    at = np.searchsorted(items.seeds, windows)
    hits = np.flatnonzero(items.seeds[np.minimum(at, len(items.seeds) - 1)] == windows)
    starts = defaultdict(set)
    for hit in hits.tolist():
        for item, offset in items.places[int(windows[hit])]:
            # Copies that start nearby share one stretch, half an item wide.
            step = max(1, len(items.words[item]) // 2)
            starts[item].add((hit - offset) // step)
    for item, blocks in starts.items():
        words = items.words[item]
        size, step = len(words), max(1, len(words) // 2)
        least = min(LEAST_SCORE * MATCH * size, LONG_COPY)
        best = (0.0, 0, 0)
        for block in blocks:
            first = max(0, (block - 1) * step)
            text = codes[first:(block + 2) * step + size]
            if np.isin(text, words).sum() * MATCH < least:
                continue
            score, end = align(words, text)
            if score > best[0]:
                back, length = align(words[::-1], text[:end][::-1])
                best = (score, first + end - length, first + end)
        if best[0] >= least:
            yield item, best[0] / (MATCH * size), *best[1:]


def word_chances(texts: DataFrame, items: Items) -> tuple[np.ndarray, float]:
    """Share of each benchmark word among all words of all documents, and their number."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(items.numbers) + 1, np.int64)
        for batch in batches:
            for part in slices(batch, 1):
                for text in part.column(1).to_pylist():
                    counts += np.bincount(items.encode(split_words(text)) + 1,
                                          minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used - 1), pa.array(counts[used])],
                                         ["word", "n"])

    found = texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n"))
    total = np.ones(len(items.numbers) + 1)
    for word, n in found.collect():  # at most one row per benchmark word
        total[word] += n
    return total[:-1] / total.sum(), float(total.sum())


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
               text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """One row for each document and benchmark item of which it holds a copy.

    `score` is 1 for a literal copy and falls with each word changed, added or left out; a long
    excerpt of a long item counts whatever its score;
    `first_word` and `end_word` place the copy among the document's words. Texts that hold
    no copy give no row, nor do NULL texts and items without words. Items of under
    LEAST_ITEM_WORDS words count only if copied literally and whole, and not at all if their words
    would meet by chance as well, as a single word does. Items go to the executors in blocks of
    bounded size, each against all documents, so no document is shuffled whatever it shares.
    """
    texts = docs.where(F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    items = benchmark.where(F.col(text_col).isNotNull()).select(
        F.col(item_col).alias("item_id"), F.col(text_col).alias("text")).distinct()
    id_type = texts.schema["doc_id"].dataType.simpleString()
    item_type = items.schema["item_id"].dataType.simpleString()
    schema = (f"doc_id {id_type}, item_id {item_type}, score double, "
              "first_word long, end_word long")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // BLOCK_CHARS + 1
    found = docs.sparkSession.createDataFrame([], schema)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        part = Items([((r["item_id"], n), r["text"]) for n, r in enumerate(rows.collect())])
        if part.keys:
            found = found.unionByName(_scan(texts, part, schema))
    return found


def _scan(texts: DataFrame, items: Items, schema: str) -> DataFrame:
    chance, words = word_chances(texts, items)
    items.choose_phrases(chance, words)
    items.choose_seeds(chance)

    def search(key, text):
        for item, *place in passages(items.encode(split_words(text)), items):
            yield key, items.keys[item][0], *place

    return per_text(texts, search, schema)


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no copy of a benchmark item, with their columns as they are."""
    return without_ids(docs, find_leaks(docs, benchmark))


def leaked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Copies of benchmark items in all documents."""
    return find_leaks(read_table(spark, folder, "documents"),
                      read_table(spark, folder, "benchmark"))
