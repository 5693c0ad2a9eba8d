"""Packing of documents into training sequences by the sum-of-squares rule."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacehouse.llm.common import per_text, read_table, stored
from pacehouse.llm.tokens import text_ids, vocabulary_path

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
# Pieces packed together in one task. Each group leaves at most a few unfilled sequences.
GROUP_PIECES = 25_000


def token_pieces(docs: DataFrame, path: str, capacity: int = SEQUENCE_TOKENS,
                 end_id: int = END_OF_DOCUMENT, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Each document's ids plus `end_id`, cut into pieces of at most `capacity` ids.

    Only documents longer than `capacity` are cut. NULL counts as an empty text, whose
    one piece holds the end id alone.
    """
    tail = np.array([end_id], "<u4").tobytes()

    def cut(key, text):
        ids = text_ids(text, path) + tail
        for number, at in enumerate(range(0, len(ids), 4 * capacity)):
            piece = ids[at:at + 4 * capacity]
            yield key, number, at // 4, len(piece) // 4, zlib.crc32(piece)

    texts = docs.select(F.col(id_col).alias("doc_id"),
                        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return per_text(texts, cut, f"doc_id {id_type}, piece int, start long, length long, "
                                "ids_crc32 long")


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece.

    The longest piece goes first. Of the open sequences with room, a piece takes the one
    after which the squared counts of sequences per remaining gap sum to the least, which
    keeps gaps of many sizes on offer; a sequence is opened only when none has room.
    """
    open_by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    counts = np.zeros(capacity + 1, np.int64)
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    used = 0
    for row in np.argsort(-lengths, kind="stable"):
        length = int(lengths[row])
        there = counts[length:capacity]
        # Moving one sequence from gap g to g - length changes the sum by twice
        # (counts[g - length] - counts[g]), plus a constant; full ones no longer count.
        change = np.where(there > 0, counts[:capacity - length] - there, np.iinfo(np.int64).max)
        if len(there) and there[best := int(change.argmin())] > 0:
            gap = best + length
            chosen = open_by_gap[gap].pop()
            counts[gap] -= 1
        else:
            gap, chosen, used = capacity, used, used + 1
        sequence[row], offset[row] = chosen, capacity - gap
        if gap > length:
            open_by_gap[gap - length].append(chosen)
            counts[gap - length] += 1
    return sequence, offset


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS,
         group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add sequence_id and offset to pieces with a `length` from 1 to `capacity`.

    Rows are dealt to groups by a hash of all their columns and a running number, and each
    group is packed by itself, so no task holds more than about `group_pieces` rows however
    many pieces are alike. All other columns are carried along.
    """
    groups = max(1, -(-pieces.count() // group_pieces))
    names = pieces.columns

    def fill(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = place(rows["length"].to_numpy(), capacity)
        return rows[names].assign(sequence_id=(int(key[0]) << 32) + sequence, offset=offset)

    dealt = pieces.withColumn("_group", F.pmod(
        F.xxhash64(*names, F.monotonically_increasing_id()), F.lit(groups)))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.groupBy("_group").applyInPandas(fill, f"{fields}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Where every token of every document lies in the packed sequences."""
    return pack(stored(token_pieces(docs, path, capacity), "token-pieces"), capacity)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 ids of the lower-cased word vocabulary."""
    return pack_documents(read_table(spark, folder, "documents"),
                          vocabulary_path("word_bpe_49k.json"))
