"""Near-duplicate documents: an exact join of shingle sets by Jaccard similarity.

Sets that are similar differ in few shingles.  The universe of shingles is
partitioned by hash into segments, more of them for larger sets; few differences
leave most segments of two similar sets equal.  So it's enough to index, for each
set, the few segments that are cheapest to compare: those with the rarest
shingles.  The smallest sets are indexed whole, and once more without each one of
their shingles.  Sets that meet in the index, and whose sketches don't rule it out, are
verified on their texts: first with the most central set of each meeting place,
then with all those that this hasn't linked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.llm.components import components
from wardwatch.llm.frequent_rows import most_frequent
from wardwatch.llm.word_hashes import chunks, mix, signed, words_of
from wardwatch.sources.staging import drop_staged, staged

SHINGLE_WORDS = 4
PERCENT = 85
BAND_GROWTH = 4
SKETCH_WORDS = 16
FREQUENT_SHINGLES = 1 << 16
FREQUENT_IN_CHUNK = 4
PAIRED_BYTES = 1 << 20


def max_difference(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Most shingles in which two sets of these sizes in sum can differ and still be similar."""
    return (100 - percent) * sizes // (100 + percent)


def small_set(percent: int) -> int:
    """Largest size up to which similar sets are equal once each has lost at most one shingle.

    The first ones that aren't are a set and one with two shingles more.
    """
    return 199 // max(1, 100 - percent)


def shingle_sets(texts: pa.Array, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Size of each text's set, and the hashes of all sets, sorted within each; a shorter text is one shingle."""
    words = words_of(texts, fold=True)
    counts = words.counts()
    short = np.flatnonzero((counts > 0) & (counts < shingle))
    starts = words.span_starts(shingle)
    text = np.concatenate([words.text_of_word()[starts], short])
    hashes = np.concatenate([words.span_hashes(starts, shingle), words.span_hashes(words.first[short], counts[short])])
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    return np.bincount(text[new], minlength=len(texts)), hashes[new]


def set_codes(sizes: np.ndarray, hashes: np.ndarray, keys: pa.Array) -> np.ndarray:
    """One number for each text's set, the same for equal sets; texts without shingles keep the number in ``keys``."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes), dtype=np.uint64)])
    ends = np.cumsum(sizes)
    whole = signed(mix(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64)))
    return np.where(sizes > 0, whole, keys.to_numpy())


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start .. start + length - 1 for each pair, in one array."""
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


def _segments(
    of: np.ndarray, hashes: np.ndarray, cost: np.ndarray, top: int, count: int, chosen: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Set number and signature of the ``chosen[i]`` cheapest of ``count`` segments of each set i, in the band of sets below ``top``."""
    seed = np.uint64(top)
    segment = (mix(hashes + seed) % np.uint64(count)).astype(np.int64)
    place = of * count + segment
    order = np.argsort(place, kind="stable")
    place, hashes, cost = place[order], hashes[order], cost[order]
    begins = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]])) if len(place) else np.empty(0, np.int64)
    # Segments without a shingle equal each other in most sets, so they cost most.
    signature = mix(np.arange(count, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + seed)
    sums, price = np.zeros(len(chosen) * count, np.uint64), np.full(len(chosen) * count, 255, np.uint8)
    if len(begins):
        sums[place[begins]] = np.add.reduceat(mix(hashes), begins)
        price[place[begins]] = np.minimum.reduceat(cost, begins)
    signature = mix(sums + np.tile(signature, len(chosen)))
    owner = np.repeat(np.arange(len(chosen)), count)
    order = np.lexsort((signature, price, owner))
    kept = order[_ranges(np.arange(len(chosen)) * count, chosen)]
    return owner[kept], signature[kept]


def signatures(sizes: np.ndarray, hashes: np.ndarray, cost: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Set number and signature; two similar sets that differ share at least one signature.  Some sets have none.

    ``cost`` grades each shingle by how frequent it is in the corpus.
    """
    first = np.cumsum(sizes) - sizes
    partner = sizes * 100 // percent
    found = []

    def members(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = _ranges(first[rows], sizes[rows])
        return np.repeat(np.arange(len(rows)), sizes[rows]), at

    small = small_set(percent)
    rows = np.flatnonzero((sizes > 0) & (sizes <= small))
    if len(rows):
        of, at = members(rows)
        codes = mix(hashes[at])
        whole = np.add.reduceat(codes, np.cumsum(sizes[rows]) - sizes[rows])
        # A set too small to be similar to what is left of it without a shingle only equals others.
        can_lose = 100 * (sizes[rows] - 1) >= percent * sizes[rows]
        can_gain = 100 * sizes[rows] >= percent * (sizes[rows] + 1)
        lost = can_lose[of]
        found += [(rows[can_gain | can_lose], mix(whole)[can_gain | can_lose]), (rows[of][lost], mix(whole[of] - codes)[lost])]
    low, top = small + 1, (small + 1) * BAND_GROWTH
    while low <= partner.max(initial=0):
        # A set just below a band can be similar to one in it.
        rows = np.flatnonzero((sizes < top) & (partner >= low))
        # One segment more than can differ between the largest sets, so that one is always equal.
        count = max(top // 3, int(max_difference(top + top * 100 // percent, percent)) + 1)
        for some in np.array_split(rows, max(1, len(rows) * top // (1 << 22))) if len(rows) else []:
            of, at = members(some)
            chosen = max_difference(sizes[some] + partner[some], percent) + 1
            owner, signature = _segments(of, hashes[at], cost[at], top, count, chosen)
            found.append((some[owner], signature))
        low, top = top, top * BAND_GROWTH
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    owner, signature = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.argsort(owner, kind="stable")
    return owner[order], signature[order]


def sketches(sizes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Rows of SKETCH_WORDS integers: for each of their bits, whether an odd number of the set's shingles falls on it.

    Two sketches differ in at most as many bits as their sets differ in shingles.
    """
    bits, ends = 64 * SKETCH_WORDS, np.cumsum(sizes)
    of, parts = np.repeat(np.arange(len(sizes)), sizes), []
    for low in range(0, len(sizes), 4096):
        high = min(low + 4096, len(sizes))
        some = slice(ends[low] - sizes[low], ends[high - 1])
        place = (of[some] - low) * bits + (hashes[some] % np.uint64(bits)).astype(np.int64)
        odd = np.bincount(place, minlength=(high - low) * bits).reshape(-1, bits) & 1
        parts.append(np.packbits(odd.astype(np.uint8), axis=1).view(np.int64))
    return np.concatenate(parts) if parts else np.empty((0, SKETCH_WORDS), np.int64)


def long_sketches(sizes: np.ndarray, hashes: np.ndarray) -> pa.ListArray:
    """Sketches with at least one bit for each shingle, of the sets that have too many for ``sketches`` to tell apart.

    Other sets get an empty one.  The numbers of bits are powers of two.
    """
    bits = np.where(sizes > 64 * SKETCH_WORDS, 1 << np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64), 0)
    ends = np.cumsum(bits // 64)
    inside = np.repeat(bits > 0, sizes)
    bit = (hashes[inside] & (np.repeat(bits, sizes)[inside] - 1).astype(np.uint64)).astype(np.int64)
    words = np.zeros(ends[-1] if len(ends) else 0, np.uint64)
    np.bitwise_xor.at(words, np.repeat(ends - bits // 64, sizes)[inside] + bit // 64, np.uint64(1) << (bit % 64).astype(np.uint64))
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(signed(words)))


def frequent_shingles(keyed: DataFrame, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles of the corpus, sorted, with a grade of 1 or more for their counts.

    Any grades give right results; good ones keep meeting places small.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                hashes, n = np.unique(shingle_sets(part.column("text"), shingle)[1], return_counts=True)
                often = n >= FREQUENT_IN_CHUNK
                yield pa.RecordBatch.from_pydict({"shingle": signed(hashes[often]), "n": n[often]})

    counts = keyed.mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    counts = staged(counts, "shingle-counts")
    rows = sorted((r["shingle"], r["n"]) for r in most_frequent(counts, FREQUENT_SHINGLES).collect())
    drop_staged(counts)
    hashes = np.array([h for h, _ in rows], np.int64)
    return hashes, np.array([min(254, n.bit_length()) for _, n in rows], np.uint8)


def _indexed(keyed: DataFrame, shingle: int, percent: int) -> DataFrame:
    """key, doc_id, size and hash of each text's set, with its sketch and signatures."""
    known, grades = frequent_shingles(keyed, shingle)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                sizes, hashes = shingle_sets(part.column("text"), shingle)
                cost = np.zeros(len(hashes), np.uint8)
                if len(known):
                    at = np.minimum(np.searchsorted(known, signed(hashes)), len(known) - 1)
                    cost = np.where(known[at] == signed(hashes), grades[at], 0).astype(np.uint8)
                owner, signature = signatures(sizes, hashes, cost, percent)
                offsets = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(sizes)))])
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("key"),
                        part.column("doc_id"),
                        pa.array(sizes),
                        pa.array(set_codes(sizes, hashes, part.column("key"))),
                        pa.ListArray.from_arrays(
                            pa.array(np.arange(len(sizes) + 1) * SKETCH_WORDS, pa.int32()),
                            pa.array(sketches(sizes, hashes).ravel()),
                        ),
                        long_sketches(sizes, hashes),
                        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(signed(signature))),
                    ],
                    names=["key", "doc_id", "size", "shingles", "sketch", "long_sketch", "signatures"],
                )

    kind = keyed.schema["doc_id"].dataType.simpleString()
    return keyed.mapInArrow(
        index,
        f"key long, doc_id {kind}, size long, shingles long, sketch array<long>, long_sketch array<long>, signatures array<long>",
    )


def verified_pairs(pairs: DataFrame, keyed: DataFrame, sets: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The rows of the staged ``pairs`` (a, b) of set codes whose texts are similar.

    ``sets`` names the ``key`` of one text for the code of each set (``shingles``).

    Texts are large, so only those of sets in a pair are moved, one for each set.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text_a", PAIRED_BYTES):
                (size_a, all_a), (size_b, all_b) = (shingle_sets(part.column(x), shingle) for x in ("text_a", "text_b"))
                pair = np.concatenate([np.repeat(np.arange(len(size)), size) for size in (size_a, size_b)])
                hashes = np.concatenate([all_a, all_b])
                order = np.lexsort((hashes, pair))
                pair, hashes = pair[order], hashes[order]
                common = np.bincount(pair[1:][(pair[1:] == pair[:-1]) & (hashes[1:] == hashes[:-1])], minlength=len(size_a))
                similar = 100 * common >= percent * (size_a + size_b - common)
                yield part.select(["a", "b"]).filter(pa.array(similar))

    members = pairs.select(F.explode(F.array("a", "b")).alias("shingles")).distinct()
    members = staged(sets.select("key", "shingles").join(members, "shingles"), "members")
    # A key stands for one text, so repeated rows are all that it can be shared by.
    texts = keyed.select("key", "text").join(members.hint("merge"), "key").dropDuplicates(["key"])
    texts = staged(texts.select("shingles", "text"), "texts")
    a, b = (texts.select(F.col("shingles").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab")
    found = pairs.join(a, "a").join(b, "b").select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")
    found = staged(found, "similar-pairs")
    for table in (members, texts):
        drop_staged(table)
    return found


def _meetings(sets: DataFrame) -> DataFrame:
    """``signature`` and ``shingles`` of the different ``sets`` that share a signature with another."""
    index = sets.select("shingles", F.explode("signatures").alias("signature")).repartition("signature")
    shared = (
        index.groupBy("signature")
        .agg(F.min("shingles").alias("low"), F.max("shingles").alias("high"))
        .where("low <> high")
        .select("signature")
    )
    # Both uses of the index read one shuffle of it.  Spark would run a semi join ahead of the
    # repartitioning and shuffle the index twice; ``shared`` names each signature once anyway.
    return index.join(shared.hint("merge"), "signature").select("signature", "shingles")


def _distinct_meetings(met: DataFrame) -> DataFrame:
    """``met`` (signature, shingles, size) with one signature of all those that bring the same sets together."""
    sets = met.groupBy("signature").agg(
        F.bit_xor(F.xxhash64("shingles")).alias("x"),
        F.bit_xor(F.xxhash64("shingles", F.lit(1))).alias("y"),
        F.count(F.lit(1)).alias("n"),
    )
    return met.join(sets.groupBy("x", "y", "n").agg(F.min("signature").alias("signature")), "signature", "left_semi")


def may_be_similar(a: str, b: str, percent: int) -> Column:
    """Whether sizes and sketches allow two sets, each a struct (shingles, size, sketch), to be similar."""
    size_a, size_b = F.col(f"{a}.size"), F.col(f"{b}.size")
    # Functions over the arrays keep the join's generated code short enough for the JVM to compile it.
    bits = F.zip_with(F.col(f"{a}.sketch"), F.col(f"{b}.sketch"), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    differing = F.aggregate(bits, F.lit(0), lambda n, x: n + x)
    return (100 * F.least(size_a, size_b) >= percent * F.greatest(size_a, size_b)) & (
        differing * (100 + percent) <= (100 - percent) * (size_a + size_b)
    )


def without_unlike_long_sets(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) of set codes that the long sketches in ``sets`` allow to be similar."""
    for x in "ab":
        pairs = pairs.join(sets.select(F.col("shingles").alias(x), F.struct("size", "long_sketch").alias(f"set_{x}")), x)
    a, b = F.col("set_a.long_sketch"), F.col("set_b.long_sketch")
    words = F.least(F.size(a), F.size(b))

    def halved(sketch: Column) -> Column:
        # The halves of a sketch together are the sketch of the same set with half the bits.
        halves = F.zip_with(F.slice(sketch, F.lit(1), words), F.slice(sketch, words + 1, words), lambda x, y: x.bitwiseXOR(y))
        return F.when(F.size(sketch) > words, halves).otherwise(sketch)

    differing = F.aggregate(F.zip_with(halved(a), halved(b), lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, x: n + x)
    unlike = differing * (100 + percent) > (100 - percent) * (F.col("set_a.size") + F.col("set_b.size"))
    comparable = (words > 0) & (F.greatest(F.size(a), F.size(b)) <= 2 * words)
    return pairs.where(~F.when(comparable, unlike).otherwise(False)).select("a", "b")


def largest_components(placed: DataFrame, place: str) -> DataFrame:
    """The ``largest`` component of each ``place`` where sets of several components meet."""
    sizes = placed.groupBy(place, "component").agg(F.count(F.lit(1)).alias("n"))
    largest = sizes.groupBy(place).agg(F.max(F.struct("n", "component")).alias("most"), F.count(F.lit(1)).alias("components"))
    return largest.where("components > 1").select(place, F.col("most.component").alias("largest"))


def across_components(rows: DataFrame, place: str) -> DataFrame:
    """Pairs ``one`` and ``other`` of ``rows`` that meet in a ``place`` and are of different components, each pair once.

    Sets of a place's largest component are never held against each other, so a
    large group of copies costs in proportion to the sets that aren't in it.
    """
    few = rows.where("component <> largest").select(place, "one", "component")
    every = rows.select(place, "largest", F.col("one").alias("other"), F.col("component").alias("other_component"))
    once = (F.col("other_component") == F.col("largest")) | (F.col("component") < F.col("other_component"))
    return few.join(every, place).where(once)


def _pair(a: str, b: str) -> list[Column]:
    a, b = F.col(f"{a}.shingles"), F.col(f"{b}.shingles")
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def _links(keyed: DataFrame, rows: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Enough links (a, b) between different sets to connect all that similar pairs connect."""
    distinct = staged(rows.where("size > 0").drop("doc_id").dropDuplicates(["shingles"]), "distinct-sets")
    met = staged(_meetings(distinct), "all-meetings")
    # Sets without changes of their own meet others most often: they link a group of copies at once.
    degree = met.groupBy("shingles").agg(F.count(F.lit(1)).alias("degree"))
    sets = staged(distinct.join(degree, "shingles").select("shingles", "key", "degree", "size", "sketch", "long_sketch"), "meeting-sets")
    drop_staged(distinct)
    every, met = met, staged(_distinct_meetings(met), "meetings")
    drop_staged(every)
    described = sets.select("shingles", F.struct("degree", "shingles", "size", "sketch").alias("one"))
    centre = met.join(described, "shingles").groupBy("signature").agg(F.max("one").alias("centre"))
    first = (
        met.join(centre, "signature")
        .where(F.col("shingles") != F.col("centre.shingles"))
        .select("shingles", "centre")
        .distinct()
        .join(described, "shingles")
        .where(may_be_similar("one", "centre", percent))
        .select(*_pair("one", "centre"))
        .distinct()
    )
    first = staged(without_unlike_long_sets(first, sets, percent), "central-pairs")
    links = verified_pairs(first, keyed, sets, shingle, percent)
    group = components(links).withColumnRenamed("node", "shingles")
    placed = met.join(group, "shingles", "left").withColumn("component", F.coalesce("component", "shingles"))
    placed = staged(placed, "placed")
    left = placed.join(largest_components(placed, "signature"), "signature").join(described, "shingles")
    left = staged(left, "unlinked")
    others = (
        across_components(left, "signature")
        .where(may_be_similar("one", "other", percent))
        .select(*_pair("one", "other"))
        .distinct()
        .join(first, ["a", "b"], "left_anti")
    )
    others = staged(without_unlike_long_sets(others, sets, percent), "other-pairs")
    links = links.union(verified_pairs(others, keyed, sets, shingle, percent))
    for table in (first, others, placed, left, sets, met):
        drop_staged(table)
    return links


def keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """doc_id and text (null counts as empty), with a ``key`` that depends on both alone."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.xxhash64(F.col(id_col), text).alias("key"), F.col(id_col).alias("doc_id"), text.alias("text"))


def groups_of(rows: DataFrame, links: DataFrame) -> DataFrame:
    """Group of each document in ``rows`` (key, doc_id, size and code of its set), as ``links`` between sets connect them."""
    group = components(links).withColumnRenamed("node", "shingles")
    placed = staged(rows.join(group, "shingles", "left").withColumn("component", F.coalesce("component", "shingles")), "components")
    smallest = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return placed.join(smallest, "component").select(
        "key",
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.when(F.col("size") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
    )


def similar_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle: int = SHINGLE_WORDS,
    percent: int = PERCENT,
) -> DataFrame:
    """One row per document: key, doc_id, n_shingles and component_id.

    Two documents are linked if the share of common word shingles is at least
    ``percent``; ``component_id`` is the smallest id that links reach.  A text of
    fewer words than a shingle is one shingle.  Null texts and texts without words
    are linked with nothing.  Equal sets count as linked.  ``key`` depends on id
    and text alone.
    """
    keyed = keyed_texts(docs, id_col, text_col)
    rows = staged(_indexed(keyed, shingle, percent), "sets")
    found = groups_of(rows.select("key", "doc_id", "size", "shingles"), _links(keyed, rows, shingle, percent))
    drop_staged(rows)
    return found


def one_per_group(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle: int = SHINGLE_WORDS,
    percent: int = PERCENT,
) -> DataFrame:
    """The rows of ``docs`` with the smallest id of their group, columns unchanged.

    Texts without words all stay.  Of rows with the same id in one group, one
    stays.
    """
    groups = similar_groups(docs, id_col, text_col, shingle, percent).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    alone = F.when(F.col("n_shingles") == 0, F.col("key"))
    chosen = groups.groupBy("component_id", alone.alias("alone")).agg(F.min("key").alias("_key")).select("_key")
    keyed = docs.select(
        F.struct(*docs.columns).alias("row"),
        F.xxhash64(F.col(id_col), F.coalesce(F.col(text_col), F.lit(""))).alias("_key"),
        # Unequal numbers keep repeated rows without words apart.
        F.when(F.coalesce(F.col(text_col), F.lit("")).rlike(r"[^ \t-\r]"), 0).otherwise(F.monotonically_increasing_id()).alias("_own"),
    )
    return keyed.join(chosen, "_key", "left_semi").dropDuplicates(["_key", "_own"]).select("row.*")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicates among all documents of the ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return similar_groups(docs).drop("key")
