"""Licence names and notices in whole texts, found by diagonal voting.

Every pair of neighbouring words in the corpus is joined by hash with its places
in the templates.  The word's position less the template's position names a
diagonal; a copied passage puts many votes on one diagonal, or on neighbouring
ones where words were added or dropped.  A name counts if all its pairs stand on
one diagonal; a notice counts if merged diagonals cover most of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardwatch.llm.word_hashes import NOT_ALPHANUMERIC, chunks, signed, words_of

PAIR = 2
HASHES_PER_ROW = 1 << 16
MIN_VOTES = 4
MAX_SHIFT = 8
MIN_COVER = 0.7

# Names that count wherever their words stand together.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Customary notices of public licences.
NOTICES = {
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
    " documentation files (the Software), to deal in the Software without restriction, including without limitation the"
    " rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
    " the following conditions are met",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
    " granted, provided that the above copyright notice and this permission notice appear in all copies",
    "apache": "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
    " Public License as published by the Free Software Foundation",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License",
    "cc-by": "This work is licensed under a Creative Commons Attribution",
}


@dataclass(frozen=True)
class Template:
    """A text to look for; ``exact`` ones count only as a whole."""

    text: str
    label: str
    exact: bool


TEMPLATES = [Template(text, label, True) for text, label in NAMES.items()] + [
    Template(text, label, False) for label, text in NOTICES.items()
]


def _pair_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Number of words of each text, and the hashes of all its word pairs."""
    words = words_of(texts, NOT_ALPHANUMERIC, fold=True)
    return words.counts(), signed(words.span_hashes(words.span_starts(PAIR), PAIR))


def _template_rows(spark: SparkSession, templates: list[Template]) -> DataFrame:
    rows = []
    for number, template in enumerate(templates):
        count, hashes = _pair_hashes(pa.array([template.text]))
        if count[0] < PAIR:
            raise ValueError(f"a template needs {PAIR} words: {template.text!r}")
        rows += [(h, number, at, template.label, template.exact, len(hashes)) for at, h in enumerate(hashes.tolist())]
    return spark.createDataFrame(rows, "pair long, template int, place int, label string, exact boolean, pairs int")


def _corpus_pairs(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Pair hashes of all texts in rows of bounded size; every document has a row with ``first`` 0."""
    kind = docs.schema[id_col].dataType.simpleString()

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                counts, hashes = _pair_hashes(part.column("text"))
                pairs = np.maximum(counts - PAIR + 1, 0)
                rows = np.maximum(-(-pairs // HASHES_PER_ROW), 1)
                of = np.repeat(np.arange(len(pairs)), rows)
                first = (np.arange(len(of)) - np.repeat(np.cumsum(rows) - rows, rows)) * HASHES_PER_ROW
                lengths = np.minimum(pairs[of] - first, HASHES_PER_ROW)
                offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("row").take(pa.array(of)),
                        part.column("doc_id").take(pa.array(of)),
                        pa.array(counts[of]),
                        pa.array(first),
                        pa.ListArray.from_arrays(offsets, pa.array(hashes)),
                    ],
                    names=["row", "doc_id", "n_words", "first", "pairs"],
                )

    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")
    )
    return rows.mapInArrow(hashed, f"row long, doc_id {kind}, n_words long, first long, pairs array<long>")


def licence_spans(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", templates: list[Template] | None = None
) -> DataFrame:
    """Verified spans: row, doc_id, n_words, label, exact, start, end (words from 0, end exclusive), cover.

    Documents without any span keep one row with a null label, null and empty
    texts included.  Rows that share an id have different ``row`` numbers.
    """
    wanted = _template_rows(docs.sparkSession, templates or TEMPLATES)
    document = ["row", "doc_id", "n_words"]
    pairs = _corpus_pairs(docs, id_col, text_col).select(*document, "first", F.posexplode_outer("pairs").alias("at", "pair"))
    # The templates are a short list; each document keeps its first pair, with or without a vote.
    votes = (
        pairs.join(F.broadcast(wanted), "pair", "left")
        .where(F.col("template").isNotNull() | ((F.col("first") == 0) & (F.coalesce("at", F.lit(0)) == 0)))
        .withColumn("word", F.col("first") + F.col("at"))
        .withColumn("diagonal", F.when(F.col("template").isNotNull(), F.col("word") - F.col("place")))
    )
    kind = ["template", "label", "exact", "pairs"]
    diagonals = votes.groupBy(*document, *kind, "diagonal").agg(
        F.collect_set("place").alias("places"), F.min("word").alias("start"), F.max("word").alias("end")
    )
    enough = F.when(F.col("exact"), F.size("places") == F.col("pairs")).otherwise(F.size("places") >= MIN_VOTES)
    # Diagonals with too few votes stay as rows without a template, so that no document is lost.
    kept = diagonals.select(
        *document, *(F.when(enough, F.col(name)).alias(name) for name in [*kind, "diagonal", "places", "start", "end"])
    ).distinct()
    by_diagonal = Window.partitionBy("row", "template").orderBy("diagonal")
    step = F.col("diagonal") - F.lag("diagonal").over(by_diagonal)
    apart = (F.coalesce(step, F.lit(0)) > F.when(F.col("exact"), 0).otherwise(MAX_SHIFT)).cast("int")
    merged = (
        kept.withColumn("apart", apart)
        .withColumn("run", F.sum("apart").over(by_diagonal))
        .groupBy(*document, *kind, "run")
        .agg(
            F.min("start").alias("start"),
            (F.max("end") + PAIR).alias("end"),
            (F.size(F.array_distinct(F.flatten(F.collect_list("places")))) / F.col("pairs")).alias("cover"),
        )
    )
    found = F.col("cover") >= MIN_COVER
    return merged.select(*document, *(F.when(found, F.col(name)).alias(name) for name in ["label", "exact", "start", "end", "cover"]))


def licence_labels(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: the places of licence names, their labels, all labels, and the best cover as score."""
    name, start = F.col("exact"), F.when(F.col("exact"), F.col("start"))

    def joined(labels):
        return F.array_join(F.sort_array(F.collect_set(labels)), ",")

    return (
        licence_spans(docs, id_col, text_col)
        .groupBy("row", "doc_id", "n_words")
        .agg(
            F.count(F.when(name, 1)).alias("n_base"),
            F.min(start).alias("first_word"),
            F.max(start).alias("last_word"),
            joined(F.when(name, F.col("label"))).alias("base_labels"),
            joined(F.col("label")).alias("labels"),
            F.coalesce(F.max("cover"), F.lit(0.0)).alias("score"),
        )
        .drop("row")
    )


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence labels of every document of the ``documents`` table."""
    return licence_labels(spark.read.parquet(f"{tables_dir}/documents.parquet"))
