"""Near-duplicate documents by an inverted join of MinHash signatures.

Each set of word shingles has a signature of 64 coordinates; two sets agree in as
many of them, on average, as they are similar.  Sets are posted under every
coordinate's value.  Two sets that agree in enough coordinates also meet in one of
their rarest values, so a set with many values of its own is skipped, and the
others are only looked for in their rarest lists, never in the longest ones.  Pairs
that agree often enough are confirmed on their whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wardwatch.llm.components import components
from wardwatch.llm.similar_documents import (
    PERCENT,
    across_components,
    groups_of,
    keyed_texts,
    largest_components,
    may_be_similar,
    set_codes,
    shingle_sets,
    sketches,
    verified_pairs,
)
from wardwatch.llm.word_hashes import chunks, mix
from wardwatch.sources.staging import drop_staged, staged

SHINGLE_WORDS = 3
COORDINATES = 64
MISSED_AT_LIMIT = 1e-6
# Four bits of each coordinate tell most unequal ones apart; a long holds those of 16 coordinates.
PER_SKETCH_WORD = 16


@lru_cache(maxsize=8)
def least_matches(percent: int, coordinates: int = COORDINATES) -> int:
    """Most agreeing coordinates to ask for, so that a pair at the limit misses them once in a million times at most."""
    p, missed = percent / 100, 0.0
    for matches in range(coordinates + 1):
        missed += comb(coordinates, matches) * p**matches * (1 - p) ** (coordinates - matches)
        if missed > MISSED_AT_LIMIT:
            return matches
    return coordinates


def minhashes(sizes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Signature of each set, one row per coordinate; sets without shingles have none that means anything."""
    filled = np.flatnonzero(sizes)
    starts = (np.cumsum(sizes) - sizes)[filled]
    out = np.zeros((COORDINATES, len(sizes)), np.uint64)
    seeds = mix(np.arange(1, 2 * COORDINATES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    for i in range(COORDINATES if len(filled) else 0):
        least = np.minimum.reduceat((hashes ^ seeds[2 * i]) * (seeds[2 * i + 1] | np.uint64(1)), starts)
        out[i, filled] = mix(least ^ seeds[i])
    return out


def _signed_sets(keyed: DataFrame, shingle: int) -> DataFrame:
    """key, doc_id, size, code and sketch of each text's set, its signature, and some bits of each coordinate."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                sizes, hashes = shingle_sets(part.column("text"), shingle)
                values = minhashes(sizes, hashes)
                nibbles = (values & np.uint64(15)) << np.tile(np.arange(PER_SKETCH_WORD, dtype=np.uint64) * np.uint64(4), COORDINATES // PER_SKETCH_WORD)[:, None]
                bits = np.bitwise_or.reduce(nibbles.reshape(-1, PER_SKETCH_WORD, len(sizes)), axis=1)
                rows = np.arange(len(sizes) + 1)
                lists = [
                    pa.ListArray.from_arrays(pa.array(rows * len(x), pa.int32()), pa.array(np.ascontiguousarray(x.T).view(np.int64).ravel()))
                    for x in (values, bits, sketches(sizes, hashes).T)
                ]
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), part.column("doc_id"), pa.array(sizes), pa.array(set_codes(sizes, hashes, part.column("key"))), *lists],
                    names=["key", "doc_id", "size", "shingles", "signature", "bits", "sketch"],
                )

    kind = keyed.schema["doc_id"].dataType.simpleString()
    return keyed.mapInArrow(sign, f"key long, doc_id {kind}, size long, shingles long, signature array<long>, bits array<long>, sketch array<long>")


def rarest_posts(sets: DataFrame, matches: int) -> DataFrame:
    """``post`` and set for the rarest values of each set that are enough to meet every set with as many matches.

    Values are ordered by the number of sets that have them.  Of any ``matches``
    common values, one lies among the first ``COORDINATES - matches + 1`` of both
    sets.  Those that no other set has need no post.
    """
    posts = sets.select("shingles", F.explode("signature").alias("post")).repartition("post")
    lists = posts.groupBy("post").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    one_set = Window.partitionBy("shingles")
    ranked = posts.join(lists.hint("merge"), "post").select(
        "post", "shingles",
        F.count(F.lit(1)).over(one_set).alias("shared"),
        F.sum("n").over(one_set).alias("popularity"),
        F.row_number().over(one_set.orderBy("n", "post")).alias("place"),
    )
    return ranked.where(F.col("place") <= F.col("shared") - matches + 1).select("post", "shingles", "popularity")


def _may_match(a: str, b: str, matches: int, percent: int) -> Column:
    """Whether two sets can agree in enough coordinates, and their sizes and sketches allow them to be similar."""
    bits = F.zip_with(F.col(f"{a}.bits"), F.col(f"{b}.bits"), lambda x, y: x.bitwiseXOR(y))
    bits = F.transform(bits, lambda x: x.bitwiseOR(F.shiftrightunsigned(x, 2).bitwiseAND(F.lit(0x3333333333333333))))
    bits = F.transform(bits, lambda x: x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(0x1111111111111111)))
    unequal = F.aggregate(bits, F.lit(0), lambda n, x: n + F.bit_count(x))
    return (unequal <= COORDINATES - matches) & may_be_similar(a, b, percent)


def _pairs(met: DataFrame, matches: int, percent: int) -> DataFrame:
    """Distinct pairs (a, b) of the sets ``one`` and ``other`` that may match."""
    a, b = F.col("one.shingles"), F.col("other.shingles")
    found = met.where(a != b).where(_may_match("one", "other", matches, percent))
    return found.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()


def _links(keyed: DataFrame, sets: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Enough links (a, b) between different sets to connect all that similar pairs connect."""
    matches = least_matches(percent)
    described = sets.select("shingles", "size", "bits", "sketch")
    posts = rarest_posts(sets, matches).join(described, "shingles")
    posts = staged(posts.select("post", "shingles", F.struct("popularity", "shingles", "size", "bits", "sketch").alias("one")), "posts")
    # The original of many copies has their most popular values, so it links them at once.
    centre = posts.groupBy("post").agg(F.max("one").alias("other"))
    first = staged(_pairs(posts.join(centre, "post"), matches, percent), "central-pairs")
    links = verified_pairs(first, keyed, sets, shingle, percent)
    group = components(links).withColumnRenamed("node", "shingles")
    placed = staged(posts.join(group, "shingles", "left").withColumn("component", F.coalesce("component", "shingles")), "placed-posts")
    left = placed.join(largest_components(placed, "post"), "post")
    others = _pairs(across_components(left, "post"), matches, percent).join(first, ["a", "b"], "left_anti")
    others = staged(others, "other-pairs")
    links = links.union(verified_pairs(others, keyed, sets, shingle, percent))
    for table in (first, others, placed, posts):
        drop_staged(table)
    return links


def minhash_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE_WORDS, percent: int = PERCENT
) -> DataFrame:
    """One row per document: key, doc_id, n_shingles, component_id and kept.

    Two documents are linked if the share of common word shingles is at least
    ``percent``; ``component_id`` is the smallest id that links reach, and the
    document of that id is kept.  A text of fewer words than a shingle is one
    shingle.  Null texts and texts without words are linked with nothing and kept.
    """
    keyed = keyed_texts(docs, id_col, text_col)
    rows = staged(_signed_sets(keyed, shingle), "signed-sets")
    sets = staged(rows.where("size > 0").drop("doc_id").dropDuplicates(["shingles"]), "distinct-sets")
    found = groups_of(rows.select("key", "doc_id", "size", "shingles"), _links(keyed, sets, shingle, percent))
    for table in (rows, sets):
        drop_staged(table)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def document_minhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicates among all documents of the ``documents`` table, and the document that each one keeps."""
    return minhash_groups(spark.read.parquet(f"{tables_dir}/documents.parquet")).drop("key")
