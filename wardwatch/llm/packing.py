"""Packing of tokenised documents into training sequences of a fixed length.

Documents are cut only where they are longer than a sequence.  Pieces are dealt
evenly into groups of a few thousand; each group is packed best-fit, and a local
search then moves and swaps pieces between its underfull sequences until some of
them are empty.  What the groups leave in sequences with much room is packed once
more, together with that of other groups.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.llm.byte_pairs import vocabulary, vocabulary_path
from wardwatch.sources.staging import drop_staged, staged

SEQUENCE_TOKENS = 2048
GROUP_PIECES = 4000
END_OF_DOCUMENT = 0
SEARCH_STEPS = 2000
# Sequences with more than this share of their tokens free are packed again.
MUCH_ROOM = 1 / 8


def _pieces(docs: DataFrame, id_col: str, text_col: str, size: int, path: str) -> DataFrame:
    """Pieces of each document's ids; all but the first have ``size`` tokens."""
    kind = docs.schema[id_col].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, dealt = vocabulary(path), 0
        for batch in batches:
            rows = []
            for at, text in enumerate(batch.column(1)):
                ids = np.append(words.encode(text.as_py()), np.uint32(END_OF_DOCUMENT)).astype("<u4")
                starts = [0, *range(len(ids) % size or size, len(ids), size)]
                for piece, (start, end) in enumerate(zip(starts, [*starts[1:], len(ids)], strict=True)):
                    rows.append((at, piece, start, end - start, zlib.crc32(ids[start:end].tobytes()), dealt))
                    dealt += 1
            if rows:
                at, *columns = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(at)), pa.array(columns[0], pa.int32()), *map(pa.array, columns[1:])],
                    names=["doc_id", "piece", "start", "length", "ids_crc32", "dealt"],
                )

    return docs.select(id_col, text_col).mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, dealt long"
    )


class Bins:
    """Pieces in sequences of ``size`` tokens."""

    def __init__(self, lengths: np.ndarray, size: int):
        self.lengths, self.size = lengths, size
        self.items: list[list[int]] = []
        self.free: list[int] = []

    def best_fit(self) -> None:
        """Place pieces from the longest on where they leave the least space."""
        open_bins: dict[int, list[int]] = defaultdict(list)
        spaces: list[int] = []
        for item in np.argsort(-self.lengths, kind="stable").tolist():
            length = int(self.lengths[item])
            at = bisect_left(spaces, length)
            if at == len(spaces):
                number = len(self.items)
                self.items.append([])
                self.free.append(self.size)
            else:
                space = spaces[at]
                number = open_bins[space].pop()
                if not open_bins[space]:
                    del spaces[at]
            self.items[number].append(item)
            self.free[number] = left = self.free[number] - length
            if left:
                if not open_bins[left]:
                    insort(spaces, left)
                open_bins[left].append(number)

    def _exchange(self, source: int, target: int, out: tuple[int, ...], back: tuple[int, ...]) -> None:
        moved = int(self.lengths[list(out)].sum() - self.lengths[list(back)].sum())
        self.items[source] = [x for x in self.items[source] if x not in out] + list(back)
        self.items[target] = [x for x in self.items[target] if x not in back] + list(out)
        self.free[source] += moved
        self.free[target] -= moved

    def _improve(self, source: int, targets: list[int]) -> bool:
        """The exchange that moves most tokens out of ``source`` into a sequence at least as full."""
        own = self.items[source]
        singles = [(int(self.lengths[x]), (x,)) for x in own]
        pairs = [
            (a + b, x + y) for i, (a, x) in enumerate(singles) for b, y in singles[i + 1 :] if a + b <= self.size
        ]
        offers = sorted(singles + pairs, reverse=True)
        item = np.array([x for b in targets for x in (-1, *self.items[b])])
        place = np.array([b for b in targets for _ in range(len(self.items[b]) + 1)])
        given = np.where(item < 0, 0, self.lengths[item])
        room = given + np.array(self.free)[place]
        best: tuple[int, ...] = (0,)
        for length, out in offers:
            if length <= best[0]:
                break
            gain = np.where((given < length) & (room >= length), length - given, 0)
            at = int(gain.argmax())
            if gain[at] > best[0]:
                best = (int(gain[at]), out, int(item[at]), int(place[at]))
        if not best[0]:
            return False
        _, out, back, target = best
        self._exchange(source, target, out, () if back < 0 else (back,))
        return True

    def search(self, steps: int = SEARCH_STEPS) -> None:
        """Empty the emptiest sequences by exchanges that each increase the sum of squared fills.

        Stops when no fewer sequences can hold all tokens, when no exchange helps, or after ``steps`` exchanges.
        """
        least = -(-int(self.lengths.sum()) // self.size)
        used = sum(map(bool, self.items))
        stuck: set[int] = set()
        for _ in range(steps):
            open_bins = sorted((b for b, x in enumerate(self.items) if x and self.free[b]), key=lambda b: -self.free[b])
            source = next((b for b in open_bins if b not in stuck), None)
            if used <= least or source is None:
                return
            targets = [b for b in open_bins if b != source and self.free[b] <= self.free[source]]
            if not targets or not self._improve(source, targets):
                stuck.add(source)
            else:
                stuck.clear()
                used -= not self.items[source]


def pack(lengths: np.ndarray, size: int = SEQUENCE_TOKENS) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece."""
    bins = Bins(np.asarray(lengths, np.int64), size)
    bins.best_fit()
    bins.search()
    number, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for sequence, items in enumerate(bins.items):
        at = 0
        for item in items:
            number[item], offset[item] = sequence, at
            at += int(lengths[item])
    return number, offset


def packed_sequences(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    size: int = SEQUENCE_TOKENS,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """One row per piece of a document: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    Every document ends with token 0, so null and empty texts are pieces of one
    token.  Only documents longer than ``size`` are cut, and only their first
    piece is shorter than ``size``.  Rows that share an id are packed one by one;
    other columns of ``docs`` are ignored.  An empty table gives no rows.
    """
    pieces = staged(_pieces(docs, id_col, text_col, size, vocabulary_path(tokenizer_file)), "pieces")
    groups = max(1, -(-pieces.count() // GROUP_PIECES))
    columns = (
        f"doc_id {pieces.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long,"
        " ids_crc32 long, sequence_id long, offset long"
    )

    def fill(group: pa.Table) -> pa.Table:
        lengths = group.column("length").to_numpy()
        number, offset = pack(lengths, size)
        sequence = (group.column("group").to_numpy() << 32) + number
        room = size - np.bincount(number, weights=lengths)[number]
        return (
            group.drop_columns(["group"])
            .append_column("sequence_id", pa.array(sequence))
            .append_column("offset", pa.array(offset))
            .append_column("loose", pa.array(room > MUCH_ROOM * size))
        )

    def refill(group: pa.Table) -> pa.Table:
        group = group.drop_columns(["group"])
        number, offset = pack(group.column("length").to_numpy(), size)
        used, number = np.unique(number, return_inverse=True)
        sequences = np.unique(group.column("sequence_id").to_numpy())
        if len(used) >= len(sequences):
            return group
        group = group.drop_columns(["sequence_id", "offset"])
        return group.append_column("sequence_id", pa.array(sequences[number])).append_column("offset", pa.array(offset))

    # Pieces are numbered within their task, so that each group gets an even share of every task.
    dealt = pieces.withColumn("group", F.col("dealt") % groups).drop("dealt")
    packed = dealt.groupBy("group").applyInArrow(fill, f"{columns}, loose boolean")
    if groups == 1:
        return packed.drop("loose")
    packed = staged(packed, "packed")
    drop_staged(pieces)
    loose = packed.where("loose").drop("loose")
    again = max(1, -(-loose.count() // GROUP_PIECES))
    loose = loose.withColumn("group", F.shiftright("sequence_id", 32) % again)
    return packed.where("not loose").drop("loose").union(loose.groupBy("group").applyInArrow(refill, columns))


def document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training sequences that hold every document of the ``documents`` table."""
    return packed_sequences(spark.read.parquet(f"{tables_dir}/documents.parquet"))
