"""Exact top-k inner-product search in three phases with one threshold per query.

1. Each query meets a sixteenth of the vectors.  The best scores found there are
   gathered, and the k-th of them is a cutoff that the true top k can't fall below.
2. Each query meets all vectors, but only most of their components are multiplied.
   What the others could add at most is known from their lengths; a vector that can't
   reach the cutoff with it is done.
3. The few others are scored in full and ranked.

Queries and vectors meet in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardwatch.sources.staging import staged

# One of so many blocks is searched for the cutoff, so about that many times k entries per query reach the ranking.
CUTOFF_STEP = 16
BLOCK_QUERIES = 1024
BLOCK_VECTORS = 4096
ROWS_AT_ONCE = 128


def scaled(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of every component; null for vectors that are null or hold null, infinity or NaN."""
    whole = F.transform(vector, lambda x: F.floor(scale * x.cast("double")).cast("long"))
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(sound, whole)


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of equal width; shorter vectors end in zeros.  Doubles where they hold every sum exactly."""
    vectors = vectors.combine_chunks()
    lengths, values = np.diff(vectors.offsets.to_numpy()), vectors.flatten().to_numpy()
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = values
    largest = float(np.abs(out).max(initial=0))
    return out.astype(np.float64) if largest * largest * width < 2**52 else out


def _best(query: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k best entries of each query, ties to the smaller id."""
    order = np.lexsort((ids, -score, query))
    first = np.searchsorted(query[order], query[order])
    return order[np.arange(len(order)) - first < k]


def _searcher(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if queries.num_rows and vectors.num_rows:
            width = max(int(np.diff(t["vector"].combine_chunks().offsets.to_numpy()).max()) for t in (queries, vectors))
            wanted, rows = _matrix(queries["vector"], width), _matrix(vectors["vector"], width)
            if wanted.dtype != rows.dtype:
                wanted, rows = wanted.astype(np.int64), rows.astype(np.int64)
            query_ids, ids = queries["query_id"].to_numpy(), vectors["vec_id"].to_numpy()
            cutoffs = queries["cutoff"].to_numpy(zero_copy_only=False).astype(float)
            # Without a cutoff, scores are complete at once and the block's own k-th best takes its place.
            most = width if np.isnan(cutoffs).any() else width - width // 8
            lengths = [np.linalg.norm(m[:, most:].astype(float), axis=1) for m in (wanted, rows)]
            for low in range(0, len(wanted), ROWS_AT_ONCE):
                some = slice(low, low + ROWS_AT_ONCE)
                own = query_ids[some, None] == ids
                partial = wanted[some, :most] @ rows[:, :most].T
                cutoff = cutoffs[some, None]
                if most == width:
                    others = np.where(own, -np.inf, partial)
                    local = np.partition(others, -min(k, len(ids)), axis=1)[:, [-min(k, len(ids))]]
                    cutoff = np.fmax(cutoff, local)
                # The margin covers rounding; scores are whole numbers.
                reach = partial + lengths[0][some, None] * lengths[1] * (1 + 1e-9) + 0.5
                query, at = np.nonzero((reach >= cutoff - 1e-12 * np.abs(cutoff)) & ~own)
                rest = np.einsum("ij,ij->i", wanted[low + query, most:], rows[at, most:])
                score = partial[query, at].astype(np.int64) + rest.astype(np.int64)
                best = _best(query, ids[at], score, k)
                found.append((query_ids[low + query[best]], ids[at[best]], score[best]))
        columns = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [np.empty(0, np.int64)] * 3
        return pa.table(dict(zip(["query_id", "vec_id", "score"], columns, strict=True)))

    return search


def _meeting(rows: DataFrame, own: str, other: str, other_blocks: int, step: int) -> DataFrame:
    """Send each block to the blocks of the other side whose number leaves the same remainder by ``step``."""
    first = F.col(own) % step
    partners = F.sequence(first, F.lit(other_blocks - 1).cast("long"), F.lit(step).cast("long"))
    return rows.where(first < other_blocks).withColumn(other, F.explode(partners))


def best_matches(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    scale: int = 256,
) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each query: query_id, rank, vec_id, score.

    Components are scaled to whole numbers, so scores are exact.  Ties go to the
    smaller id, and no query matches its own id.  Rows with a null id, a null
    vector or a null or non-finite component take no part; of queries with equal
    ids, one is answered.  Repeated vectors count each.  Shorter vectors are read
    as if they ended in zeros.
    """

    def clean(rows: DataFrame, name: str) -> DataFrame:
        rows = rows.select(F.col(id_col).cast("long").alias(name), scaled(F.col(vector_col), scale).alias("vector"))
        return rows.where(F.col(name).isNotNull() & F.col("vector").isNotNull())

    vectors = staged(clean(vectors, "vec_id"), "vectors")
    queries = staged(clean(queries, "query_id").groupBy("query_id").agg(F.min("vector").alias("vector")), "queries")
    query_blocks = max(1, -(-queries.count() // BLOCK_QUERIES))
    vector_blocks = max(1, -(-vectors.count() // BLOCK_VECTORS))
    vectors = vectors.withColumn("v", F.pmod(F.xxhash64("vec_id", "vector"), F.lit(vector_blocks)))
    queries = queries.withColumn("q", F.pmod(F.xxhash64("query_id"), F.lit(query_blocks)))

    def scored(asked: DataFrame, step: int) -> DataFrame:
        a = _meeting(asked, "q", "v", vector_blocks, step).groupBy("q", "v")
        b = _meeting(vectors, "v", "q", query_blocks, step).groupBy("q", "v")
        search = _searcher(k)
        return a.cogroup(b).applyInArrow(lambda x, y: search(x, y), "query_id long, vec_id long, score long")

    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    gathered = scored(queries.withColumn("cutoff", F.lit(None).cast("long")), min(CUTOFF_STEP, vector_blocks))
    ranks = gathered.withColumn("rank", F.row_number().over(by_score))
    cutoffs = ranks.where(F.col("rank") == k).select("query_id", F.col("score").alias("cutoff"))
    entries = scored(queries.join(cutoffs, "query_id", "left"), 1)
    ranked = entries.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every 50th row of the ``embeddings`` table."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return best_matches(vectors.where(F.col("vec_id") % 50 == 0), vectors)
