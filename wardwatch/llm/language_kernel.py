"""Language identification with string kernels.

The kernel of two texts is the share of character n-grams of several lengths
that both contain.  Nyström landmarks stand for the whole kernel matrix: a text
is described by its kernel values with a few labelled texts, and one ridge
regression per language, fitted to a bounded sample, scores that description.
Training and scoring are products of matrices over batches of texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.llm.word_hashes import mix, text_buffer

SAMPLE_PER_LANGUAGE = 400
LANDMARKS_PER_LANGUAGE = 40
GRAM_LENGTHS = (1, 2, 3)
GRAM_BITS = 13
CHUNK_BYTES = 1 << 20
RIDGE = 1e-2
UNKNOWN = "und"
MAX_LANGUAGES = 500

_LETTER = regex.compile(r"\p{L}")


def gram_presence(texts: pa.Array) -> np.ndarray:
    """One row per text: which hashed n-grams of its lower-cased UTF-8 bytes occur, in ``2**GRAM_BITS`` columns."""
    data, offsets = text_buffer(texts)
    fold = np.arange(256, dtype=np.uint8)
    fold[65:91] += 32
    codes = mix(np.arange(1, 257, dtype=np.uint64))[fold]
    out = np.zeros((len(texts), 1 << GRAM_BITS), bool)
    for row, (start, end) in enumerate(zip(offsets, offsets[1:], strict=False)):
        for low in range(start, end, CHUNK_BYTES):
            part = codes[data[low : min(end, low + CHUNK_BYTES + max(GRAM_LENGTHS) - 1)]]
            sums = np.zeros(len(part) + 1, np.uint64)
            for length in range(1, max(GRAM_LENGTHS) + 1):
                sums = sums[:-1] * np.uint64(0x9E3779B97F4A7C15) + part[length - 1 :]
                if not len(sums):
                    break
                if length in GRAM_LENGTHS:
                    out[row, sums >> np.uint64(64 - GRAM_BITS)] = True
    return out


def _kernel(presence: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    a, b = presence.astype(np.float32), landmarks.astype(np.float32)
    size = np.sqrt(np.outer(np.maximum(a.sum(1), 1), np.maximum(b.sum(1), 1)))
    return (a @ b.T) / size


@dataclass
class LanguageModel:
    """Landmark rows, regression weights with a bias row, and language names."""

    landmarks: np.ndarray
    weights: np.ndarray
    languages: list[str]

    def scores(self, presence: np.ndarray) -> np.ndarray:
        return _kernel(presence, self.landmarks) @ self.weights[:-1] + self.weights[-1]


def fitted(presence: np.ndarray, languages: np.ndarray) -> LanguageModel:
    """Kernel ridge regression of each language against the others, on sample rows in a fixed order."""
    names, label = np.unique(languages, return_inverse=True)
    chosen = np.concatenate([np.flatnonzero(label == i)[:LANDMARKS_PER_LANGUAGE] for i in range(len(names))])
    landmarks = presence[chosen]
    values, vectors = np.linalg.eigh(_kernel(landmarks, landmarks).astype(np.float64))
    good = values > 1e-6 * values.max()
    whiten = vectors[:, good] / np.sqrt(values[good])
    features = _kernel(presence, landmarks) @ whiten
    target = np.where(label[:, None] == np.arange(len(names)), 1.0, -1.0)
    # Every language has the same weight, however many of its texts the sample holds.
    weight = (1 / np.bincount(label))[label][:, None]
    centre, middle = (weight * features).sum(0) / weight.sum(), (weight * target).sum(0) / weight.sum()
    left = features - centre
    solved = np.linalg.solve(
        left.T @ (weight * left) + RIDGE * np.eye(left.shape[1]), left.T @ (weight * (target - middle))
    )
    return LanguageModel(
        landmarks, np.vstack([whiten @ solved, middle - centre @ solved]).astype(np.float32), names.tolist()
    )


def sample_presence(labelled: DataFrame, text_col: str, lang_col: str, id_col: str) -> tuple[np.ndarray, np.ndarray]:
    """n-grams and languages of at most SAMPLE_PER_LANGUAGE rows per language, chosen by a hash of their ids.

    Raises ValueError for more than MAX_LANGUAGES languages.
    """
    rows = labelled.where(F.col(lang_col).isNotNull()).select(
        F.col(lang_col).cast("string").alias("lang"), F.xxhash64(id_col).alias("h"), F.col(text_col).alias("text")
    )
    counts = {row["lang"]: row["n"] for row in rows.groupBy("lang").agg(F.count("*").alias("n")).limit(MAX_LANGUAGES + 1).collect()}
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    if not counts:
        return np.empty((0, 1 << GRAM_BITS), bool), np.empty(0, str)
    # A share of each language slightly above the wanted number keeps the sort small.
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, 1.5 * SAMPLE_PER_LANGUAGE / n))))
    few = rows.where(F.pmod("h", F.lit(1 << 30)) <= share[F.col("lang")] * (1 << 30))

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 1024):
                part = batch.slice(low, 1024)
                bits = np.packbits(gram_presence(part.column("text")), axis=1)
                yield pa.RecordBatch.from_arrays(
                    [part.column("lang"), part.column("h"), pa.array([row.tobytes() for row in bits], pa.binary())],
                    names=["lang", "h", "grams"],
                )

    found = sorted((r["lang"], r["h"], bytes(r["grams"])) for r in few.mapInArrow(grams, "lang string, h long, grams binary").collect())
    kept, seen = [], dict.fromkeys(counts, 0)
    for lang, _, bits in found:
        seen[lang] += 1
        if seen[lang] <= SAMPLE_PER_LANGUAGE:
            kept.append((lang, bits))
    bits = np.frombuffer(b"".join(bits for _, bits in kept), np.uint8).reshape(len(kept), -1)
    return np.unpackbits(bits, axis=1).astype(bool), np.array([lang for lang, _ in kept])


def languages(
    docs: DataFrame, labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id"
) -> DataFrame:
    """``docs`` with ``lang_pred`` and its ``score`` from 0 to 1, learnt from the texts of ``labelled``.

    Texts that are null or have no letter, and all texts where nothing is
    labelled, get ``und`` with score 0.
    """
    grams, names = sample_presence(labelled, text_col, lang_col, id_col)
    model = fitted(grams, names) if len(names) else None

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts):
        known = texts.map(lambda text: bool(text) and _LETTER.search(text) is not None).to_numpy(bool)
        names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        rows = np.flatnonzero(known) if model else []
        for low in range(0, len(rows), 512):
            some = rows[low : low + 512]
            values = model.scores(gram_presence(pa.array(texts.iloc[some], pa.large_string())))
            best = values.argmax(1)
            odds = np.exp(4 * (values - values.max(1, keepdims=True)))
            names[some], scores[some] = np.array(model.languages, object)[best], 1 / odds.sum(1)
        return pd.DataFrame({"lang_pred": names, "score": scores})

    kept = [name for name in docs.columns if name not in ("lang_pred", "score")]
    return docs.select(*kept, predict(F.col(text_col)).alias("_found")).select(*kept, "_found.*")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a quarter of the rows, by a checksum of the id, is held out from training."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = docs.withColumn("held_out", held_out)
    return languages(docs.drop("lang"), docs.where(~F.col("held_out"))).select(
        "doc_id", "held_out", "lang_pred", "score"
    )
