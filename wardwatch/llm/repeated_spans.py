"""Removal of long word sequences that occur more than once in the corpus.

The windows of all texts form a De Bruijn graph: each leads to the one that starts
a word later.  It is built and compacted in two steps, so that a repeated passage
costs a few rows instead of one per word.

- Within a text, neighbouring windows led by the same run of a few words (the one
  with the smallest hash in them) are one path at once.
- Across texts, a repeated path is joined to the one before it where neither has
  another neighbour anywhere.  Such paths stand side by side wherever they occur, so
  they are found side by side at the place where each was first seen.

All windows of a repeated path repeat.  A path that occurs once can still share
windows with others of the same leader: those are read at their source and compared
one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardwatch.llm.frequent_rows import most_frequent
from wardwatch.llm.word_hashes import Words, chunks, signed, words_of
from wardwatch.sources.staging import drop_staged, staged

WINDOW_WORDS = 35
EDGE_WORDS = 8

# The most frequent leaders and paths, at most so many, are each split over this many parts of a join.
HOT_KEYS = 4096
HOT_PARTS = 64
ALL_WINDOWS = -1


def leaders(hashes: np.ndarray, width: int) -> np.ndarray:
    """Position of the smallest value in each run of ``width`` values, the first one of equals."""
    at, size = np.arange(len(hashes)), 1
    while size < width:
        step = min(size, width - size)
        left, right = at[:-step], at[step:]
        at, size = np.where(hashes[left] <= hashes[right], left, right), size + step
    return at


def _paths(words: Words, window: int, edge: int) -> dict[str, np.ndarray]:
    """Paths of consecutive texts: text number, hashes of leader, path and the path before it, first window and number of windows.

    ``inner`` is false for the first path of a text, which has none before it.
    """
    starts = words.span_starts(window)
    if not len(starts):
        return {name: np.empty(0, np.int64) for name in ("text", "leader", "path", "before", "inner", "first", "windows")}
    edges = words.span_hashes(np.arange(len(words.hashes) - edge + 1), edge)
    lead = leaders(edges, window - edge + 1)[starts]
    text = words.text_of_word()[starts]
    begins = np.flatnonzero(np.concatenate([[True], (lead[1:] != lead[:-1]) | (text[1:] != text[:-1])]))
    windows = np.diff(np.append(begins, len(starts)))
    first, text = starts[begins], text[begins]
    path = signed(words.span_hashes(first, windows + window - 1))
    return {
        "text": text,
        "leader": signed(edges[lead[begins]]),
        "path": path,
        "before": np.roll(path, 1),
        "inner": np.concatenate([[False], text[1:] == text[:-1]]),
        "first": first - words.first[text],
        "windows": windows,
    }


def _corpus_paths(keyed: DataFrame, window: int, edge: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                found = _paths(words_of(part.column("text")), window, edge)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("key").take(pa.array(found["text"])),
                        pa.array(found["leader"]),
                        pa.array(found["path"]),
                        pa.array(found["before"], mask=~found["inner"].astype(bool)),
                        pa.array(found["first"].astype(np.int32)),
                        pa.array(found["windows"].astype(np.int32)),
                    ],
                    names=["key", "leader", "path", "before", "first", "windows"],
                )

    return keyed.mapInArrow(cut, "key long, leader long, path long, before long, first int, windows int")


def _branch_windows(keyed: DataFrame, branches: DataFrame, window: int) -> DataFrame:
    """Hash of every window of the given paths, read from the text where each was first seen."""
    sources = branches.groupBy("source.key").agg(
        F.collect_list(F.struct("path", "n", "source.first", "source.windows")).alias("paths")
    )

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                words = words_of(part.column("text"))
                paths = part.column("paths")
                of = np.repeat(np.arange(len(paths)), np.diff(paths.offsets.to_numpy()))
                path, n, first, windows = (x.to_numpy() for x in paths.flatten().flatten())
                row = np.repeat(np.arange(len(path)), windows)
                step = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
                hashes = words.span_hashes((words.first[of] + first)[row] + step, window)
                yield pa.RecordBatch.from_pydict(
                    {"path": path[row], "n": n[row], "step": step.astype(np.int32), "window": signed(hashes)}
                )

    return (
        keyed.join(sources, "key").select("text", "paths").mapInArrow(look_up, "path long, n long, step int, window long")
    )


def _split_join(rows: DataFrame, found: DataFrame, on: str, spread: str, hot: DataFrame, how: str) -> DataFrame:
    """Join ``rows`` to ``found`` by ``on``, dealing the rows of each ``hot`` key over several tasks by ``spread``."""
    hot = F.broadcast(hot.select(on, F.lit(True).alias("hot")))
    part = F.when(F.col("hot"), F.pmod(F.xxhash64(spread), F.lit(HOT_PARTS))).otherwise(F.lit(0).cast("long"))
    parts = F.when(F.col("hot"), F.sequence(F.lit(0).cast("long"), F.lit(HOT_PARTS - 1).cast("long")))
    dealt = rows.join(hot, on, "left").withColumn("part", part).drop("hot")
    copied = found.join(hot, on, "left").withColumn("part", F.explode(F.coalesce(parts, F.array(F.lit(0).cast("long"))))).drop("hot")
    return dealt.join(copied, [on, "part"], how).drop("part")


def _compacted(paths: DataFrame) -> DataFrame:
    """Repeated paths joined to nonbranching ones: hash of the first path, number of occurrences and of windows.

    If a path always follows the same one and occurs as often, that one is always
    followed by it.  Both then have their first occurrence in the same text, next to
    each other.
    """
    source = Window.partitionBy("source.key").orderBy("source.first")
    joined = (F.col("n_before") == F.col("n")) & (F.col("lowest_before") == F.col("highest_before"))
    joined &= (F.lag("path").over(source) == F.col("lowest_before")) & (F.lag("n").over(source) == F.col("n"))
    heads = paths.where("n > 1").withColumn("head", F.when(~F.coalesce(joined, F.lit(False)), F.col("path")))
    heads = heads.withColumn("head", F.last("head", ignorenulls=True).over(source))
    return heads.groupBy(F.col("head").alias("path")).agg(F.max("n").alias("n"), F.sum("source.windows").cast("int").alias("windows"))


def repeated_windows(keyed: DataFrame, window: int = WINDOW_WORDS, edge: int = EDGE_WORDS) -> DataFrame:
    """Runs of repeated windows per text: key and ``runs`` (first window, number of windows, bits of the repeated ones).

    ``keyed`` has a ``key`` for each text, the same for the same text.  Bits of
    ``ALL_WINDOWS`` stand for all windows of a run of any length.
    """
    if not edge < window <= edge + 62:
        raise ValueError(f"a window needs more than {edge} words and at most {edge + 62}")
    every = staged(_corpus_paths(keyed, window, edge), "paths")
    known = staged(every.groupBy("leader").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "shared-leaders")
    hot = most_frequent(known, HOT_KEYS)
    shared = staged(_split_join(every, known.select("leader"), "leader", "key", hot, "left_semi"), "shared-paths")
    drop_staged(every)
    paths = shared.groupBy("leader", "path").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.struct("key", "first", "windows")).alias("source"),
        F.count("before").alias("n_before"),
        F.min("before").alias("lowest_before"),
        F.max("before").alias("highest_before"),
    )
    paths = staged(paths, "distinct-paths")

    once = paths.where("n = 1").select("leader").distinct()
    compared = _split_join(paths, once, "leader", "path", hot, "left_semi")
    windows = staged(_branch_windows(keyed, compared, window), "branch-windows")
    repeated = windows.groupBy("window").agg(F.sum("n").alias("times")).where("times > 1").select("window")
    bits = (
        windows.where("n = 1")
        .join(repeated, "window", "left_semi")
        .groupBy("path")
        .agg(F.sum(F.expr("shiftleft(1L, step)")).alias("bits"))
    )
    single = paths.where("n = 1").join(bits, "path").select("source.key", "source.first", "source.windows", "bits")

    compacted = staged(_compacted(paths), "compacted-paths")
    occurrences = shared.select("path", "key", "first")
    passages = _split_join(occurrences, compacted.drop("n"), "path", "key", most_frequent(compacted, HOT_KEYS), "inner")
    runs = single.unionByName(passages.select("key", "first", "windows", F.lit(ALL_WINDOWS).cast("long").alias("bits")))
    return runs.groupBy("key").agg(F.collect_list(F.struct("first", "windows", "bits")).alias("runs"))


def _covered(count: int, first: np.ndarray, windows: np.ndarray, bits: np.ndarray, window: int) -> np.ndarray:
    """Which words some repeated window covers."""
    whole = bits == ALL_WINDOWS
    run, step = np.nonzero(bits[~whole, None] >> np.arange(window) & 1)
    starts = np.concatenate([first[whole], first[~whole][run] + step])
    ends = np.concatenate([(first + windows)[whole] - 1, first[~whole][run] + step]) + window
    change = np.bincount(starts, minlength=count + 1) - np.bincount(ends, minlength=count + 1)
    return np.cumsum(change[:-1]) > 0


def without_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW_WORDS, edge: int = EDGE_WORDS
) -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``kept``: the words outside repeated windows, joined by spaces.

    Words are separated by ASCII white space.  A window repeats if its words stand
    anywhere else in the table, in the same text or a copied row too.  Null and
    empty texts have no words and an empty ``kept``.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64(F.col(id_col), text).alias("key"), text.alias("text"))
    runs = staged(repeated_windows(rows.select("key", "text"), window, edge), "repeats")

    @F.pandas_udf("n_words long, n_removed long, kept string")
    def cut(texts, firsts, windows, bits):
        out = []
        for text, first, length, repeated in zip(texts, firsts, windows, bits, strict=True):
            kept = words = text.encode().split()
            if first is not None:
                covered = _covered(len(words), first, length, repeated, window)
                kept = [word for word, gone in zip(words, covered.tolist(), strict=True) if not gone]
            out.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
        return pd.DataFrame(out, columns=["n_words", "n_removed", "kept"])

    return rows.join(runs, "key", "left").select("row", cut("text", "runs.first", "runs.windows", "runs.bits").alias("cut")).select("row.*", "cut.*")


def with_unique_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut from the texts; all rows stay, and texts without any stay as they are."""
    found = without_repeats(docs.select(F.struct(*docs.columns).alias("_row"), F.col(id_col).alias("_id"), F.col(text_col).alias("_text")), "_id", "_text")
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("_text"))
    return found.select(*(text.alias(name) if name == text_col else F.col("_row")[name].alias(name) for name in docs.columns))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that stand in repeated passages, and a digest of the others."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return without_repeats(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.encode("kept", "UTF-8"), 256).alias("kept_sha256")
    )
