"""Exact BPE encoding and decoding with a lexicon of frequent words.

Spark counts the words of the whole corpus.  The most frequent ones, with their
token ids, are compiled into a minimal acyclic transducer: words share prefixes
and suffixes, and the numbers on a word's arcs add up to its row in a table of
ids.  The file is shipped to every executor and memory-mapped there; words that
it lacks are merged from their bytes, so every text gets its exact ids.
"""

from __future__ import annotations

import hashlib
import mmap
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.llm.byte_pairs import WORD_PATTERN, Vocabulary, segments, vocabulary, vocabulary_path
from wardwatch.llm.frequent_rows import most_frequent
from wardwatch.sources.staging import drop_staged, staged, staged_file

LEXICON_WORDS = 1 << 16
CACHED_WORDS = 1 << 19
MAX_WORD_CHARS = 64

_LETTER, _NUMBER, _SPACE = "A-Za-zªµºÀ-ÖØ-öø-ɏ", "0-9²³¹¼½¾", "\t-\r \x85\xa0"
# Most texts need only characters that the faster module re can class.
_ONLY_LATIN = re.compile("[\x00-ɏ]*")
_LATIN_WORDS = re.compile(
    f" ?[{_LETTER}]+| ?[{_NUMBER}]+|'s|'t|'re|'ve|'m|'ll|'d| ?[^{_SPACE}{_LETTER}{_NUMBER}]+"
    f"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)
_ALL_WORDS = regex.compile(WORD_PATTERN)


def split_words(text: str) -> list[str]:
    """The words that BPE merges one by one; a text with characters newer than Python's tables is one word."""
    if _ONLY_LATIN.fullmatch(text):
        return _LATIN_WORDS.findall(text)
    signs = set(text)
    if signs & set("\x1c\x1d\x1e\x1f") or any(unicodedata.category(sign) == "Cn" for sign in signs):
        return [text]
    return _ALL_WORDS.findall(text)


def _minimal(words: list[bytes]) -> tuple[list[tuple[bool, tuple[tuple[int, int], ...]]], int]:
    """States of the smallest acyclic automaton for sorted words, children first, and its root.

    A state is a flag (a word ends here) with its arcs (byte, state).  States with
    equal flags and arcs are one state, so words share their endings.
    """
    states: dict[tuple[bool, tuple[tuple[int, int], ...]], int] = {}
    path: list[tuple[bool, list[tuple[int, int]]]] = [(False, [])]
    last = b""

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            ends, arcs = path.pop()
            number = states.setdefault((ends, tuple(arcs)), len(states))
            path[-1][1].append((last[len(path) - 1], number))

    for word in words:
        shared = next((i for i, (a, b) in enumerate(zip(last, word, strict=False)) if a != b), min(len(last), len(word)))
        close(shared)
        path.extend((False, []) for _ in word[shared:])
        path[-1] = (True, path[-1][1])
        last = word
    close(0)
    root = states.setdefault((path[0][0], tuple(path[0][1])), len(states))
    return list(states), root


def compiled(entries: dict[str, list[int]]) -> bytes:
    """The transducer file of words and their ids: lengths, then arrays of arcs and ids."""
    words = sorted((word.encode(), ids) for word, ids in entries.items())
    states, root = _minimal([word for word, _ in words])
    below = np.zeros(len(states), np.int64)  # words that end at a state or after it
    first, labels, targets, outputs = [0], bytearray(), [], []
    for number, (ends, arcs) in enumerate(states):
        count = int(ends)
        for label, target in arcs:
            labels.append(label)
            targets.append(target)
            outputs.append(count)
            count += int(below[target])
        below[number] = count
        first.append(len(labels))
    id_starts = np.cumsum([0, *(len(ids) for _, ids in words)])
    arrays = [first, targets, outputs, [ends for ends, _ in states], id_starts, [x for _, ids in words for x in ids]]
    header = np.array([root, len(labels), *map(len, arrays)], "<u4").tobytes()
    return header + b"".join(np.array(x, "<u4").tobytes() for x in arrays) + bytes(labels)


class Lexicon:
    """A memory-mapped transducer file."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self._map = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        numbers = memoryview(self._map)[: len(self._map) // 4 * 4].cast("I")
        self._root, labels, *lengths = numbers[:8]
        starts = [8, *(8 + int(x) for x in np.cumsum(lengths))]
        self._first, self._targets, self._outputs, self._ends, self._id_starts, _ = (
            numbers[a:b] for a, b in zip(starts, starts[1:], strict=False)
        )
        self._ids, self._labels = 4 * starts[5], 4 * starts[6]

    def get(self, word: str) -> bytes | None:
        """Ids of a word as little-endian unsigned 32-bit integers; None if the lexicon lacks it."""
        state, row, find, labels = self._root, 0, self._map.find, self._labels
        for byte in word.encode():
            arc = find(byte.to_bytes(), labels + self._first[state], labels + self._first[state + 1]) - labels
            if arc < 0:
                return None
            row += self._outputs[arc]
            state = self._targets[arc]
        if not self._ends[state]:
            return None
        return self._map[self._ids + 4 * self._id_starts[row] : self._ids + 4 * self._id_starts[row + 1]]


class Encoder(dict):
    """Ids of whole texts; keeps the ids of words met lately."""

    def __init__(self, words: Vocabulary, lexicon: Lexicon):
        super().__init__()
        self.vocabulary, self.lexicon = words, lexicon
        self._special = re.compile("|".join(map(re.escape, words.special)) or "(?!)")

    def __missing__(self, word: str) -> bytes:
        ids = self.lexicon.get(word) if len(word) <= MAX_WORD_CHARS else None
        if ids is None:
            ids = np.array(self.vocabulary.word_ids(word), "<u4").tobytes()
        if len(word) <= MAX_WORD_CHARS:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def _plain(self, text: str) -> bytes:
        return b"".join(b"".join(map(self.__getitem__, split_words(part))) for part in segments(text))

    def encode(self, text: str | None) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers; strings of special tokens give their ids."""
        text, parts, start = text or "", [], 0
        for found in self._special.finditer(text):
            parts += [self._plain(text[start : found.start()]), self.vocabulary.special[found[0]].to_bytes(4, "little")]
            start = found.end()
        return b"".join([*parts, self._plain(text[start:])])


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str, lexicon_file: str) -> Encoder:
    return Encoder(vocabulary(tokenizer_file), Lexicon(SparkFiles.get(lexicon_file)))


def frequent_words(docs: DataFrame, text_col: str = "text", size: int = LEXICON_WORDS) -> DataFrame:
    """Up to ``size`` words of all texts with their counts, the most frequent ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            rows = pa.RecordBatch.from_pydict({"word": list(found), "n": list(found.values())})
            found.clear()
            return rows

        for batch in batches:
            for text in batch.column(0):
                for part in segments(text.as_py() or ""):
                    found.update(split_words(part))
                if len(found) >= CACHED_WORDS:
                    yield counted()
        if found:
            yield counted()

    words = docs.select(text_col).mapInArrow(count, "word string, n long").where(F.length("word") <= MAX_WORD_CHARS)
    return most_frequent(staged(words.groupBy("word").agg(F.sum("n").alias("n")), "word-counts"), size)


def ship_lexicon(docs: DataFrame, text_col: str = "text", tokenizer_file: str | None = None) -> str:
    """Compile the frequent words of ``docs`` and ship the file to the executors; returns its name there."""
    spark, words = docs.sparkSession, vocabulary(vocabulary_path(tokenizer_file))
    frequent = frequent_words(docs, text_col)
    entries = {row["word"]: words.word_ids(row["word"]) for row in frequent.collect()}
    drop_staged(frequent)
    path = staged_file(spark, compiled(entries), "lexicon")
    spark.sparkContext.addFile(path)
    return path.rsplit("/", 1)[-1]


def encoded(docs: DataFrame, text_col: str = "text", tokenizer_file: str | None = None) -> DataFrame:
    """``docs`` with column ``ids``: the token ids of each whole text, as little-endian unsigned 32-bit integers.

    Null counts as an empty text, which has no ids.
    """
    path, lexicon = vocabulary_path(tokenizer_file), ship_lexicon(docs, text_col, tokenizer_file)

    @F.pandas_udf("binary")
    def ids(texts):
        encoder = _encoder(path, lexicon)
        return texts.map(encoder.encode)

    return docs.withColumn("ids", ids(F.col(text_col)))


def decoded(docs: DataFrame, ids_col: str = "ids", tokenizer_file: str | None = None) -> DataFrame:
    """``docs`` with column ``decoded``: the text of the token ids in ``ids_col``."""
    path = vocabulary_path(tokenizer_file)

    @F.pandas_udf("string")
    def texts(ids):
        words = vocabulary(path)
        return ids.map(lambda x: words.decode(np.frombuffer(x or b"", "<u4")))

    return docs.withColumn("decoded", texts(F.col(ids_col)))


def coding_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and SHA-256 of the ids and of the decoded text of every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return decoded(encoded(docs)).select(
        "doc_id",
        F.expr("cast(octet_length(ids) div 4 as long)").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )
