"""Exact token ids of a word-end BPE vocabulary, one merge per distinct word.

A vocabulary whose pre-tokenizer drops white space never merges across it, so a
text's ids are the ids of its white-space separated chunks in a row. Chunks repeat
heavily, hence each is encoded once per Python worker and remembered.
"""

from __future__ import annotations

import functools
import json
import os
import re

import numpy as np

# Characters whose normal form, lower case and letter class are the same everywhere:
# printable ASCII and the accented Latin-1 letters. Other chunks go to the library whole.
PLAIN_CHUNK = re.compile(r"[!-~À-ÖØ-öø-ÿ]+")
PRE_TOKEN = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")
WORD_END = "</w>"
# Chunks a worker remembers before it starts afresh; bounds its memory.
REMEMBERED = 1_000_000


def byte_alphabet() -> dict[int, str]:
    """Byte-level BPE writes each byte as one visible character.

    Visible Latin-1 characters stand for themselves; the rest follow from 256 on.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {b: chr(b) for b in visible} | {b: chr(256 + n) for n, b in enumerate(hidden)}


class WordTokenizer:
    """Encodes white-space free chunks with a tokenizers .json file."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        if model.get("end_of_word_suffix") != WORD_END:
            raise ValueError(f"{path}: only vocabularies with word ends can be counted by chunk")
        self.vocabulary = model["vocab"]
        self.library = Tokenizer.from_file(path)
        self.model = self.library.model
        self.alphabet = byte_alphabet()
        self.special = [t.content for t in self.library.get_added_tokens_decoder().values()]

    def pre_tokens(self, chunk: str) -> list[str] | None:
        """The chunk's pre-tokens in the byte alphabet; None if only the library can tell."""
        if not PLAIN_CHUNK.fullmatch(chunk) or any(s in chunk for s in self.special):
            return None
        found = PRE_TOKEN.findall(chunk.lower())
        if chunk.isascii():
            return found
        return [p.encode().decode("latin-1").translate(self.alphabet) for p in found]

    def merge(self, pre_token: str) -> list[int]:
        return [t.id for t in self.model.tokenize(pre_token)]

    def whole(self, chunk: str) -> list[int]:
        return self.library.encode(chunk, add_special_tokens=False).ids

    def ids(self, chunk: str) -> list[int]:
        found = self.pre_tokens(chunk)
        return self.whole(chunk) if found is None else [i for p in found for i in self.merge(p)]


@functools.lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


class Remembered(dict):
    """Answers of `function(chunk)` by UTF-8 chunk, computed when first asked for."""

    def __init__(self, function):
        super().__init__()
        self.function = function

    def __missing__(self, chunk: bytes):
        answer = self[chunk] = self.function(chunk.decode())
        return answer

    def trimmed(self) -> "Remembered":
        if len(self) > REMEMBERED:
            self.clear()
        return self


@functools.lru_cache(maxsize=2)
def chunk_ids(path: str) -> Remembered:
    """Little-endian unsigned 32-bit ids of each chunk."""
    tokenizer = word_tokenizer(path)
    return Remembered(lambda chunk: np.array(tokenizer.ids(chunk), "<u4").tobytes())


def text_ids(text: bytes | None, path: str) -> bytes:
    """The ids of a whole text as little-endian unsigned 32-bit integers."""
    known = chunk_ids(path).trimmed()
    return b"".join(map(known.__getitem__, (text or b"").split()))


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in `folder`, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
