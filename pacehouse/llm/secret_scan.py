"""Secrets in text: known forms, and strings that read as random."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacehouse.llm.common import per_text, read_table, slices, without_ids

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
                    r"([A-Za-z0-9+/_.=-]+)", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")
# Numbers and ruled lines, which have no letter, are no keys.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{16,}")

ORDINARY = re.compile(r"(?<!\S)[A-Za-z0-9+/_=-]{8,}")
WORD = re.compile(r"[A-Za-z]+|[0-9]+")

# Documents whose strings train the two models, in expectation.
TRAINING_DOCS = 20_000
SYMBOLS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
LOWER, UPPER, DIGITS = SYMBOLS[:26], SYMBOLS[26:52], SYMBOLS[52:62]
# Alphabets in which keys are written: hexadecimal, base 32, letters and digits, base 64.
KEY_ALPHABETS = (DIGITS + "ABCDEF", UPPER + "234567", LOWER + DIGITS, UPPER + DIGITS,
                 LOWER + UPPER + DIGITS, LOWER + UPPER + DIGITS + "+/", LOWER + UPPER + DIGITS + "-_")
# Characters drawn from each alphabet to train its model.
KEY_CHARACTERS = 200_000
# Chance that an ordinary string goes on with any symbol at all. It bounds what one rare transition
# can say, so that an abbreviation within a name doesn't make the whole name random.
ANY_SYMBOL = 0.05
# Bits by which the random model must win, per character and in all.
LEAST_BITS_PER_CHAR = 1.0
LEAST_BITS = 20.0


POSITION = np.full(128, len(SYMBOLS) - 1, np.int64)
POSITION[np.frombuffer(SYMBOLS.encode(), np.uint8)] = np.arange(len(SYMBOLS))


def _codes(string: str) -> np.ndarray:
    """Position of each character in SYMBOLS; other ASCII characters count as the last one."""
    return POSITION[np.frombuffer(string.encode(), np.uint8)]


def _blanked(text: str, found: list[tuple[str, int, int]]) -> str:
    """The text with the spans found replaced by as many blanks."""
    parts, last = [], 0
    for _, start, end in found:
        if end > last:
            parts += [text[last:max(start, last)], " " * (end - max(start, last))]
            last = end
    return "".join(parts) + text[last:]


def _place(span: tuple[str, int, int]) -> tuple[int, int]:
    return span[1], KINDS.index(span[0])


def known_spans(text: str) -> list[tuple[str, int, int]]:
    """Assignments, access keys and long hex strings, by start, then kind."""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 12]
    found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    return sorted(found, key=_place)


def labelled_strings(text: str) -> Iterator[tuple[str, int]]:
    """Training strings: values of known secrets are random (1), what else is written is not (0).

    Prose has few identifiers, so the text's words are also joined as identifiers join them:
    in snake, constant and camel case, and as a path.
    """
    known = known_spans(text)
    for kind, start, end in known:
        yield ASSIGN.match(text, start)[1] if kind == "assign" else text[start:end], 1
    rest = _blanked(text, known)
    for word in ORDINARY.findall(rest):
        yield word, 0
    words = WORD.findall(rest)
    lower = "_".join(words).lower()
    yield from ((string, 0) for string in (
        lower, lower.upper(), lower.replace("_", "-"), lower.replace("_", "/"),
        "".join(word.capitalize() for word in words), "".join(filter(str.isdigit, words))))


def transitions(string: str) -> np.ndarray:
    """How often each symbol follows each other one."""
    codes, size = _codes(string), len(SYMBOLS)
    return np.bincount(codes[:-1] * size + codes[1:], minlength=size * size).reshape(size, size)


def transition_bits(pairs: np.ndarray, any_symbol: float = 0.0) -> np.ndarray:
    """log2 of smoothed transition chances from transition counts."""
    smoothed = pairs + 0.5
    chances = smoothed / smoothed.sum(axis=-1, keepdims=True)
    return np.log2((1 - any_symbol) * chances + any_symbol / len(SYMBOLS))


def random_keys() -> np.ndarray:
    """Transition counts of random strings, for each of KEY_ALPHABETS; the same in every run."""
    rng = np.random.default_rng(0)
    return np.array([transitions("".join(rng.choice(list(alphabet), KEY_CHARACTERS)))
                     for alphabet in KEY_ALPHABETS])


def train(docs: DataFrame, training_docs: int = TRAINING_DOCS, id_col: str = "doc_id",
          text_col: str = "text") -> np.ndarray:
    """Bits that each character transition speaks for a random string, one table per random model.

    The model of ordinary strings and one of random strings are counted on the labelled strings
    of about `training_docs` documents chosen by a hash of their id; as a corpus has few
    secrets, and of few kinds, strings drawn from each key alphabet train further random models.
    Without any ordinary string nothing can be told apart, and all bits are 0.
    """
    share = training_docs / max(1, docs.count())
    luck = F.shiftrightunsigned(F.xxhash64(F.lit("secrets"), id_col), 11) / F.lit(float(1 << 53))
    sample = docs.where((luck < share) & F.col(text_col).isNotNull()).select(id_col, text_col)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros((2, len(SYMBOLS), len(SYMBOLS)), np.int64)
        for batch in batches:
            for part in slices(batch, 1):
                for text in part.column(1).to_pylist():
                    for string, label in labelled_strings(text):
                        pairs[label] += transitions(string)
        at = np.nonzero(pairs)
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, pa.int64()) for column in (*at, pairs[at])], ["label", "a", "b", "n"])

    counts = sample.mapInArrow(count, "label long, a long, b long, n long")
    total = np.zeros((2, len(SYMBOLS), len(SYMBOLS)))
    for label, a, b, n in counts.groupBy("label", "a", "b").agg(F.sum("n")).collect():
        total[label, a, b] = n
    random = np.concatenate([total[1:], random_keys()])
    return (transition_bits(random) - transition_bits(total[0], ANY_SYMBOL)) * total[0].any()


def random_spans(text: str, bits: np.ndarray) -> Iterator[tuple[str, int, int]]:
    """Strings that one of the random models explains better than the ordinary one."""
    for match in CANDIDATE.finditer(text):
        codes = _codes(match[0])
        score = bits[:, codes[:-1], codes[1:]].sum(axis=1).max() - np.log2(len(bits))
        if score >= max(LEAST_BITS, LEAST_BITS_PER_CHAR * len(match[0])):
            yield "random", *match.span()


def joined(found: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in found)


def find_secrets(docs: DataFrame, bits: np.ndarray | None = None, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Counts and spans of secrets in every text.

    `base_sha256` digests the spans of known forms; `spans` also lists strings that the
    random model explains better and that no known form covers. `bits` comes from `train`,
    by default on `docs`. NULL counts as an empty text, which has none. One row per input
    row; other columns are not read.
    """
    bits = train(docs, id_col=id_col, text_col=text_col) if bits is None else bits

    def report(key, text):
        base = known_spans(text)
        found = sorted([*base, *random_spans(_blanked(text, base), bits)], key=_place)
        yield (key, *(sum(s[0] == kind for s in base) for kind in KINDS[:3]),
               hashlib.sha256(joined(base).encode()).hexdigest(), joined(found))

    texts = docs.select(F.col(id_col).alias("doc_id"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return per_text(texts, report, f"doc_id {id_type}, n_assign long, n_access long, "
                                   "n_hex long, base_sha256 string, spans string")


def without_secrets(docs: DataFrame) -> DataFrame:
    """The documents in which no secret was found, with their columns as they are.

    Rows without an id or a text stay.
    """
    return without_ids(docs, find_secrets(docs).where(F.col("spans") != ""))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents."""
    return find_secrets(read_table(spark, folder, "documents"))
