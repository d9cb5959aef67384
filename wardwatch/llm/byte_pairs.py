"""Token ids of whole texts under a byte-level BPE vocabulary in the file format of the tokenizers library."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import tiktoken

VOCABULARY_FILE = "byte_bpe_50k.json"
SEGMENT_CHARS = 1 << 20

# How byte-level BPE splits a text into the words that it merges one by one.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_BORDER = re.compile(r"(?<=[A-Za-z.,]) (?=[A-Za-z])")


def vocabulary_path(path: str | None = None) -> str:
    """``path``, or the vocabulary in the folder named by TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def _bytes_of_signs() -> dict[str, int]:
    """Byte-level vocabularies write bytes that don't print as characters from 256 on."""
    printed = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printed]
    return {chr(b): b for b in printed} | {chr(256 + i): b for i, b in enumerate(others)}


def segments(text: str, size: int = SEGMENT_CHARS) -> Iterator[str]:
    """Parts of a long text, cut where a word begins, so that what is made of them stays small."""
    start = 0
    while len(text) - start > size and (border := _BORDER.search(text, start + size)):
        yield text[start : border.start()]
        start = border.start()
    yield text[start:] if start else text


class Vocabulary:
    """Ids and bytes of the tokens; the strings of special tokens in a text give their ids."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        signs = _bytes_of_signs()
        self.special = {x["content"]: x["id"] for x in content["added_tokens"]}
        ranks = {
            bytes(signs[sign] for sign in token): number
            for token, number in content["model"]["vocab"].items()
            if token not in self.special
        }
        self.bytes_of = {number: token for token, number in ranks.items()}
        self.bytes_of |= {number: token.encode() for token, number in self.special.items()}
        self._encoding = tiktoken.Encoding(
            "documents", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=self.special
        )

    def word_ids(self, word: str) -> list[int]:
        """Ids of a text without special tokens."""
        return self._encoding.encode_ordinary(word)

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a whole text as unsigned 32-bit integers; null counts as empty."""
        parts = [
            np.array(self._encoding.encode(segment, allowed_special="all"), "<u4") for segment in segments(text or "")
        ]
        return parts[0] if len(parts) == 1 else np.concatenate(parts)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; bytes that aren't UTF-8 become replacement characters."""
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    """One vocabulary per Python worker."""
    return Vocabulary(path)
