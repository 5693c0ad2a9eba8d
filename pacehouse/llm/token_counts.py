"""Token counts with a shortcut for words that are one token."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacehouse.llm.common import per_text, read_table
from pacehouse.llm.tokens import (WORD_END, Remembered, WordTokenizer, vocabulary_path,
                                  word_tokenizer)


def proven_words(tokenizer: WordTokenizer) -> frozenset[str]:
    """Vocabulary strings that, standing alone, encode to exactly their own token.

    A string can be in the vocabulary and still be out of reach of the merges, or be
    cut up by the pre-tokenizer, so each one is put to the library.
    """
    names = {chr_: byte for byte, chr_ in tokenizer.alphabet.items()}
    ends = [w.removesuffix(WORD_END) for w in tokenizer.vocabulary if w.endswith(WORD_END)]
    plain = {}
    for word in ends:
        try:
            plain[word] = bytes(names[c] for c in word).decode()
        except UnicodeDecodeError:  # part of a character
            continue
    encoded = tokenizer.library.encode_batch(list(plain.values()), add_special_tokens=False)
    return frozenset(word for word, e in zip(plain, encoded)
                     if e.ids == [tokenizer.vocabulary[word + WORD_END]])


@functools.lru_cache(maxsize=2)
def _chunk_counts(path: str) -> Remembered:
    tokenizer = word_tokenizer(path)
    proven = proven_words(tokenizer)

    def count(chunk: str) -> int:
        found = tokenizer.pre_tokens(chunk)
        if found is None:
            return len(tokenizer.whole(chunk))
        return sum(1 if p in proven else len(tokenizer.merge(p)) for p in found)

    return Remembered(count)


def count_tokens(docs: DataFrame, path: str, limit: int = 2048, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Bytes and tokens of every text, and whether it exceeds `limit` tokens.

    Equal to the library's own count without added special tokens. NULL counts as an
    empty text, which has no tokens. Each input row gives one row, repeated or not; other
    columns are not read.
    """
    def count(key, text):
        known = _chunk_counts(path).trimmed()
        n = sum(map(known.__getitem__, text.split()))
        yield key, len(text), n, n > limit

    texts = docs.select(F.col(id_col).alias("doc_id"),
                        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return per_text(texts, count,
                    f"doc_id {id_type}, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents under the lower-cased word vocabulary."""
    return count_tokens(read_table(spark, folder, "documents"),
                        vocabulary_path("word_bpe_49k.json"))
