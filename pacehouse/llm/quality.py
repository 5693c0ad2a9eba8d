"""Line-first cleaning: rules drop lines, and a document that loses too much goes."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacehouse.llm.common import per_text, read_table, slices

SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
# Share of its words that a document may lose to the line rules.
MOST_LOST = 0.5
# Where `judged` gives the verdict.
KEPT = 6

SENTENCE_END = re.compile(r"""[.!?;:…。！？]["'”’»)\]]*(?:\s|$)""")
# Phrases of page furniture, not of content.
BOILERPLATE = (
    "all rights reserved", "cookie policy", "use of cookies", "uses cookies", "accept cookies",
    "enable javascript", "requires javascript", "lorem ipsum", "terms of use",
    "terms of service", "terms and conditions", "privacy policy", "licensed under",
    "released under the", "sign up for our newsletter",
)
# Prose mentions such things, too, so a line of it is longer.
BOILERPLATE_WORDS = 30
# These invite the reader to click, but only in lines of a few words.
PROMPTS = ("click here", "read more")
PROMPT_WORDS = 4
# Share of a line's characters that may be symbols.
MOST_SYMBOLS = 0.2
SEPARATORS = frozenset("|»›·•>")
# A line of at least so many words needs a sentence end somewhere.
LONG_LINE_WORDS = 12
# So many menu entries in a row are navigation; fewer may be headings.
MENU_LINES = 3
# A longer entry has capitals on all of its words; other lines may be verse.
MENU_WORDS = 3


def line_fails(line: str, phrases: Sequence[str] = BOILERPLATE + PROMPTS) -> str | None:
    """The rule that a line with words fails, if any: navigation, symbols, shouting,
    boilerplate or punctuation."""
    words = line.split()
    if sum(w in SEPARATORS for w in words) * 5 >= len(words) and len(words) > 1:
        return "navigation"
    if sum(map(line.count, SYMBOLS)) > MOST_SYMBOLS * sum(map(len, words)):
        return "symbols"
    if line.count("!") * 2 > len(words) > 3 or (len(words) > 5 and line.isupper()):
        return "shouting"
    if phrases and len(words) <= BOILERPLATE_WORDS and any(
            p in line.lower() for p in phrases if len(words) <= PROMPT_WORDS or p not in PROMPTS):
        return "boilerplate"
    if len(words) >= LONG_LINE_WORDS and not SENTENCE_END.search(line):
        return "punctuation"
    return None


def menu_lines(lines: Sequence[str]) -> list[bool]:
    """Whether each line stands in a run of short lines without a sentence end."""
    found: list[bool] = []
    for entry, run in groupby(lines, _like_menu_entry):
        size = len(list(run))
        found += [entry and size >= MENU_LINES] * size
    return found


def _like_menu_entry(line: str) -> bool:
    words = line.split()
    return (len(words) < LONG_LINE_WORDS and not SENTENCE_END.search(line)
            and not line.rstrip().endswith((",", "，", "、"))
            and (len(words) <= MENU_WORDS or not any(word[0].islower() for word in words)))


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a 3-word window found at least twice in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    seen = Counter(windows)
    count = covered = 0
    for start, window in enumerate(windows):
        if seen[window] > 1:
            count += start + 3 - max(covered, start)
            covered = start + 3
    return count


def judged(text: str) -> tuple:
    """The figures, verdict and clean text that `clean_documents` gives for one text."""
    raw = text.encode()
    words = raw.split()
    lines = text.split("\n")
    blank = sum(map(text.count, " \t\n\v\f\r"))
    with_word = [line for line in lines if line.strip(" \t\v\f\r")]
    repeated = repeated_words(words)
    failed = len(words) < LEAST_WORDS or 100 * repeated > MOST_REPEATED_PERCENT * len(words)
    lowered = text.lower()
    phrases = [p for p in BOILERPLATE + PROMPTS if p in lowered]
    passed = [line for line, menu in zip(with_word, menu_lines(with_word))
              if not menu and not line_fails(line, phrases)]
    left = sum(len(line.encode().split()) for line in passed)
    return (len(words), len(text) - blank, sum(map(text.count, SYMBOLS)),
            len(with_word) - len(set(with_word)), repeated, failed,
            not failed and left >= (1 - MOST_LOST) * len(words), len(words) - left,
            "\n".join(passed))


def clean_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Word and line figures of every text, its clean text, and whether to keep it.

    A document fails at once with under 50 words or if over half of its words lie in
    repeated 3-word windows. Otherwise each line is put to the rules of `line_fails` and `menu_lines`, and
    the document is rejected if over half of its words stood in lines that failed.
    `clean_text` holds the lines that passed. NULL counts as an empty text, which fails.
    Words are separated by ASCII white space. One row per input row; other columns are
    not read.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return per_text(texts, lambda key, text: [(key, *judged(text))],
                    f"doc_id {id_type}, n_words long, word_chars long, n_symbols long, "
                    "n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, "
                    "n_lost_words long, clean_text string")


def well_formed(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their clean text and all other columns as they are."""
    place = docs.columns.index("text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, place):
                found = [judged(text or "") for text in part.column(place).to_pylist()]
                texts = pa.array([row[-1] for row in found], part.schema.field(place).type)
                kept = pa.array([row[KEPT] for row in found], pa.bool_())
                yield part.set_column(place, part.schema.field(place), texts).filter(kept)

    return docs.mapInArrow(clean, docs.schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Figures and verdict for all documents."""
    return clean_documents(read_table(spark, folder, "documents")).drop("clean_text")
