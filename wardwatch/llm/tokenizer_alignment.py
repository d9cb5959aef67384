"""Alignment of two tokenizers over a corpus: which tokens of one cover the same text as tokens of the other.

Both tokenizers cut the same bytes, so the byte offsets where tokens end decide
everything: tokens that overlap are linked, and offsets where both end cut the
text into groups.  Texts are encoded once and their ids stored; a first pass over
these counts how often each pair of ids is linked.
Distinct pairs get slots by minimal perfect hashing; counts are dense vectors over
those slots, added up in a tree of tasks.  A second pass aligns the stored ids
again and looks their links up.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from wardwatch.llm.byte_pairs import segments, vocabulary, vocabulary_path
from wardwatch.llm.frequent_rows import most_frequent
from wardwatch.llm.perfect_hash import PerfectHash
from wardwatch.llm.word_hashes import chunks, text_buffer
from wardwatch.sources.staging import drop_staged, staged

PIECES_FILE = "piece_bpe_32k.model"
# The most frequent pairs are looked up in a table of this many, the others by a join.
TABLE_PAIRS = 1 << 20
PAIRS_IN_MEMORY = 1 << 22
# Pairs are dealt by their piece, which can meet each id of the other tokenizer once.
SHARDS = 256
VECTORS_PER_TASK = 64
# Packed ids of one tokenizer that are aligned at a time.
PACKED_BYTES = 1 << 20


def pieces_path(path: str | None = None) -> str:
    """``path``, or the piece model in the folder named by TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], PIECES_FILE)


def _digits(count: int) -> np.ndarray:
    """Decimal digits of 0 .. count - 1 as rows of bytes, filled up with zero bytes."""
    width = len(str(count))
    return np.frombuffer(b"".join(str(i).encode().ljust(width, b"\0") for i in range(count)), np.uint8).reshape(count, width)


def _id_type(size: int) -> np.dtype:
    """The smallest type that holds the ids of ``size`` tokens."""
    return np.min_scalar_type(size - 1)


def _unpacked(packed: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a column of packed ids, and how many each row has."""
    kind = _id_type(size)
    data, offsets = text_buffer(packed)
    return data[offsets[0] : offsets[-1]].view(kind).astype(np.int64), np.diff(offsets).astype(np.int64) // kind.itemsize


class Alignment:
    """Tokens a and b of consecutive texts, and their links: a pair of tokens for each stretch that no token end cuts."""

    def __init__(self, a: pa.Array, b: pa.Array, length_a: np.ndarray, length_b: np.ndarray):
        (self.a, self.n_a), (self.b, self.n_b) = (_unpacked(*x) for x in ((a, len(length_a)), (b, len(length_b))))
        ends_a, ends_b = np.cumsum(length_a[self.a]), np.cumsum(length_b[self.b])
        ends = np.zeros(int(ends_a[-1]) + 1 if len(ends_a) else 1, np.uint8)
        ends[ends_a] = 1
        ends[ends_b] |= 2
        ends = ends[np.flatnonzero(ends)]
        self.link_a, self.link_b = (np.cumsum(ends & bit > 0) - (ends & bit > 0) for bit in (1, 2))
        self.closes = ends == 3
        self.text = np.repeat(np.arange(len(a)), self.n_a)[self.link_a]

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum of each text's values, of which there's one per link."""
        total = np.zeros(len(self.n_a), np.int64)
        np.add.at(total, self.text, values)
        return total

    def groups(self, digits_a: np.ndarray, digits_b: np.ndarray) -> list[bytes]:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3``."""
        last_a, last_b = (np.zeros(len(ids), bool) for ids in (self.a, self.b))
        last_a[self.link_a[self.closes]] = last_b[self.link_b[self.closes]] = True
        group_a, group_b = (np.cumsum(last) - last for last in (last_a, last_b))
        upto_a, upto_b = (np.concatenate([[0], np.flatnonzero(last) + 1]) for last in (last_a, last_b))
        place_a = np.arange(len(self.a)) + upto_b[group_a]
        place_b = np.arange(len(self.b)) + upto_a[group_b + 1]
        width = max(digits_a.shape[1], digits_b.shape[1])
        signs = np.zeros((len(self.a) + len(self.b), width + 1), np.uint8)
        signs[place_a, : digits_a.shape[1]] = digits_a[self.a]
        signs[place_b, : digits_b.shape[1]] = digits_b[self.b]
        signs[place_a, width] = np.where(last_a, ord("|"), ord(","))
        signs[place_b, width] = np.where(last_b, ord(";"), ord(","))
        tokens = np.cumsum(self.n_a + self.n_b)
        signs[tokens[self.n_a > 0] - 1, width] = 0
        length = np.ones(len(signs), np.int64)
        length[place_a] += np.count_nonzero(digits_a, axis=1)[self.a]
        length[place_b] += np.count_nonzero(digits_b, axis=1)[self.b]
        length[tokens[self.n_a > 0] - 1] -= 1
        written = np.concatenate([[0], np.cumsum(length)])[np.concatenate([[0], tokens])]
        flat = signs[signs > 0].tobytes()
        return [flat[low:high] for low, high in zip(written, written[1:], strict=False)]


class Aligner:
    """Both tokenizers, with the bytes of their tokens."""

    def __init__(self, byte_file: str, pieces_file: str):
        self.words = vocabulary(byte_file)
        self.pieces = SentencePieceProcessor(model_file=pieces_file)
        size = max(self.words.bytes_of) + 1
        self.bytes_a = [self.words.bytes_of.get(i, b"") for i in range(size)]
        names = (self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size()))
        self.bytes_b = [
            bytes([int(name[3:5], 16)]) if self.pieces.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)
        ]
        self.length_a, self.length_b = (np.array([len(x) for x in known]) for known in (self.bytes_a, self.bytes_b))
        self.digits_a, self.digits_b = _digits(len(self.bytes_a)), _digits(len(self.bytes_b))

    def _ids(self, text: str | None) -> tuple[list[int], list[int]]:
        if not text:
            return [], []
        whole = " " + text
        b = self.pieces.encode(text)
        # Tokens of bytes always give them back; pieces stand for a text that may have been normalised.
        if b"".join(map(self.bytes_b.__getitem__, b)) != whole.encode():
            return [], []
        first, *others = map(self.words.word_ids, segments(whole))
        return [*first, *(i for part in others for i in part)] if others else first, b

    def encode(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Packed ids ``a`` and ``b`` of each text; one whose tokens don't give back its bytes has none."""
        types = [_id_type(len(known)) for known in (self.bytes_a, self.bytes_b)]
        packed = [[np.array(ids, t).tobytes() for ids, t in zip(self._ids(text.as_py()), types, strict=True)] for text in texts]
        return {name: pa.array([x[side] for x in packed], pa.binary()) for side, name in enumerate("ab")}

    def align(self, ids: pa.RecordBatch) -> Alignment:
        return Alignment(ids.column("a"), ids.column("b"), self.length_a, self.length_b)

    def pairs(self, found: Alignment) -> np.ndarray:
        """One number for the two ids of each link."""
        return found.a[found.link_a] * len(self.bytes_b) + found.b[found.link_b]


@lru_cache(maxsize=1)
def _aligner(byte_file: str, pieces_file: str) -> Aligner:
    return Aligner(byte_file, pieces_file)


def _pair_vector(keys: pa.Table) -> PerfectHash:
    """Slots of a shard's distinct pairs, the same in every task."""
    return PerfectHash(np.unique(keys.column("pair").to_numpy()).view(np.uint64))


def pair_counts(encoded: DataFrame, byte_file: str, pieces_file: str) -> DataFrame:
    """``pair``, ``n`` (links that hold it in the corpus) and ``best`` (no other pair of its piece has more)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_file, pieces_file)
        pairs, counts = np.empty(0, np.int64), np.empty(0, np.int64)
        waiting: list[np.ndarray] = []
        for batch in batches:
            for part in chunks(batch, "a", PACKED_BYTES):
                waiting.append(aligner.pairs(aligner.align(part)))
                if sum(map(len, waiting)) > PAIRS_IN_MEMORY:
                    pairs, counts = _merged(pairs, counts, waiting)
                    if len(pairs) > PAIRS_IN_MEMORY:
                        yield pa.RecordBatch.from_pydict({"pair": pairs, "n": counts})
                        pairs, counts = pairs[:0], counts[:0]
        pairs, counts = _merged(pairs, counts, waiting)
        yield pa.RecordBatch.from_pydict({"pair": pairs, "n": counts})

    pieces = len(_aligner(byte_file, pieces_file).bytes_b)
    counted = encoded.select("a", "b").mapInArrow(count, "pair long, n long")
    shard = (F.col("pair") % pieces % SHARDS).cast("int")
    counted = counted.select(shard.alias("shard"), F.spark_partition_id().alias("task"), "pair", "n")
    counted = staged(counted, "task-pairs")
    keys = staged(counted.select("shard", "pair").distinct(), "pairs")

    def vector(rows: pa.Table, keys: pa.Table) -> pa.Table:
        slots, total = _pair_vector(keys), np.zeros(0, np.int64)
        if rows.num_rows:
            total = np.zeros(len(slots), np.int64)
            np.add.at(total, slots.slots(rows.column("pair").to_numpy().view(np.uint64)), rows.column("n").to_numpy())
        shard = keys.column("shard")[:1].to_pylist() if len(total) else []
        return pa.table({"shard": pa.array(shard, pa.int32()), "counts": pa.array([total] if shard else [], pa.list_(pa.int64()))})

    def total(vectors: pa.Table, keys: pa.Table) -> pa.Table:
        slots = _pair_vector(keys)
        counts = sum((np.asarray(x.values) for x in vectors.column("counts")), np.zeros(len(slots), np.int64))
        pair = slots.keys.view(np.int64)
        most = np.zeros(pieces, np.int64)
        np.maximum.at(most, pair % pieces, counts)
        return pa.table({"pair": pair, "n": counts, "best": counts == most[pair % pieces]})

    # Each task adds up the counts of some tasks into one vector for each shard; the last ones add up those vectors.
    last = counted.agg(F.max("task")).first()[0]
    branches = (last or 0) // VECTORS_PER_TASK + 1
    branched = counted.withColumn("branch", F.col("task") % branches)
    spread = keys.withColumn("branch", F.explode(F.sequence(F.lit(0), F.lit(branches - 1))))
    vectors = branched.groupBy("shard", "branch").cogroup(spread.groupBy("shard", "branch")).applyInArrow(vector, "shard int, counts array<long>")
    found = staged(vectors.groupBy("shard").cogroup(keys.groupBy("shard")).applyInArrow(total, "pair long, n long, best boolean"), "pair-counts")
    for table in (counted, keys):
        drop_staged(table)
    return found


def _merged(pairs: np.ndarray, counts: np.ndarray, waiting: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Counts of pairs with those of ``waiting`` added, which is emptied."""
    every = np.concatenate([pairs, *waiting])
    weights = np.concatenate([counts, np.ones(len(every) - len(pairs), np.int64)])
    waiting.clear()
    pairs, place = np.unique(every, return_inverse=True)
    total = np.zeros(len(pairs), np.int64)
    np.add.at(total, place, weights)
    return pairs, total


def frequent_pairs(counts: DataFrame, size: int) -> tuple[PerfectHash, np.ndarray, np.ndarray]:
    """Slots, counts and best marks of at most ``size`` pairs, those linked most often."""
    rows = most_frequent(counts, size).toArrow()
    pairs, n, best = (rows.column(c).to_numpy() for c in ("pair", "n", "best"))
    table = PerfectHash(pairs.view(np.uint64))
    order = np.argsort(table.slots(pairs.view(np.uint64)))
    return table, n[order], best[order]


def aligned(
    docs: DataFrame,
    text_col: str = "text",
    byte_file: str | None = None,
    pieces_file: str | None = None,
    table_pairs: int = TABLE_PAIRS,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """``row`` (the columns ``keep`` of ``docs``, by default all) with figures of its alignment.

    n_a and n_b: tokens; n_groups: stretches between offsets where both end;
    n_links: overlapping token pairs; n_best: links whose id pair is linked most
    often of all pairs with the same piece; count_sum: corpus counts of all links;
    groups_sha256: digest of the groups as ``a1,a2|b1;a3|b2,b3``.  Tokens are taken
    of the text behind a space; strings of special tokens are plain text.  Texts that are null,
    empty or not given back byte by byte have no tokens: zeros and an empty digest.
    """
    byte_file, pieces_file = vocabulary_path(byte_file), pieces_path(pieces_file)
    rows = docs.select(F.struct(*(keep or docs.columns)).alias("row"), F.col(text_col).alias("text"))
    row_type = f"row {rows.schema['row'].dataType.simpleString()}"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_file, pieces_file)
        for batch in batches:
            for part in chunks(batch):
                yield pa.RecordBatch.from_pydict({"row": part.column("row"), **aligner.encode(part.column("text"))})

    encoded = staged(rows.mapInArrow(encode, f"{row_type}, a binary, b binary"), "tokens")
    counts = pair_counts(encoded, byte_file, pieces_file)
    shipped = docs.sparkSession.sparkContext.broadcast(frequent_pairs(counts, table_pairs))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, (table, n, best) = _aligner(byte_file, pieces_file), shipped.value
        for batch in batches:
            for part in chunks(batch, "a", PACKED_BYTES):
                found = aligner.align(part)
                pairs = aligner.pairs(found)
                slots = table.slots(pairs.view(np.uint64))
                known = slots >= 0
                count, is_best = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), np.int64)
                count[known], is_best[known] = n[slots[known]], best[slots[known]]
                rare = np.concatenate([[0], np.cumsum(found.per_text((~known).astype(np.int64)))])
                groups = found.groups(aligner.digits_a, aligner.digits_b)
                yield pa.RecordBatch.from_pydict(
                    {
                        "row": part.column("row"),
                        "n_a": found.n_a, "n_b": found.n_b,
                        "n_groups": found.per_text(found.closes.astype(np.int64)),
                        "n_links": found.per_text(np.ones(len(pairs), np.int64)),
                        "n_best": found.per_text(is_best), "count_sum": found.per_text(count),
                        "groups_sha256": [hashlib.sha256(x).hexdigest() if x else "" for x in groups],
                        "rare": pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(pairs[~known])),
                    }
                )

    figures = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string, rare array<long>"
    first = staged(
        encoded.mapInArrow(measure, f"{row_type}, {figures}").withColumn("at", F.monotonically_increasing_id()),
        "alignments",
    )
    drop_staged(encoded)
    # Pairs outside the table are looked up by a join; there are few such links, as these pairs are rare.
    rare = first.select("at", F.explode("rare").alias("pair")).join(counts, "pair").groupBy("at")
    rare = rare.agg(F.count_if("best").alias("more_best"), F.sum("n").alias("more_count"))
    return first.join(rare, "at", "left").select(
        "row", "n_a", "n_b", "n_groups", "n_links",
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_count", F.lit(0))).alias("count_sum"),
        "groups_sha256",
    )


def document_alignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alignment figures of every document of the ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return aligned(docs, keep=["doc_id"]).select("row.doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
