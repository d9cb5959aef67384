"""Document quality rules with verdicts on whole hosts.

Every document is measured with built-in Spark expressions.  Failures of the
document rules are then added up per host (a web domain or another source), the
failure rate of each host is shrunk towards the corpus by a beta prior fitted to
all hosts, and the documents of a host that fails nearly always are rejected even
where a single one passes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.sources.staging import staged

WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
HOST_FAILURE_LIMIT = 0.9


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _covered_words(hashes: Column, window: int) -> Column:
    """Words covered by the windows whose hash occurs twice or more."""
    ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeated = bound(
        ordered,
        lambda rows: F.filter(
            rows, lambda row, j: (F.get(rows, j + 1)["h"] == row["h"]) | ((j > 0) & (F.get(rows, j - 1)["h"] == row["h"]))
        ),
    )
    return F.aggregate(
        F.sort_array(F.transform(repeated, lambda row: row["i"])),
        F.struct(F.lit(0).alias("total"), F.lit(-window).alias("last")),
        lambda seen, at: F.struct(
            (seen["total"] + F.least(F.lit(window), at - seen["last"])).alias("total"), at.alias("last")
        ),
        lambda seen: seen["total"],
    )


def _window_hashes(words: Column, window: int) -> Column:
    """Hash of every run of ``window`` words, built from the hashes of two shorter runs that cover it."""

    def joined(hashes: Column, step: int) -> Column:
        return bound(
            hashes,
            lambda h: F.zip_with(
                F.slice(h, F.lit(1), F.size(h) - step),
                F.slice(h, F.lit(step + 1), F.size(h) - step),
                lambda a, b: F.xxhash64(a, b),
            ),
        )

    hashes, length = F.transform(words, lambda w: F.xxhash64(w)), 1
    while length < window:
        step = min(length, window - length)
        hashes, length = joined(hashes, step), length + step
    return hashes


def _repeat_words(words: Column, window: int) -> Column:
    return F.when(
        F.size(words) > window,
        bound(
            _window_hashes(words, window),
            lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), _covered_words(h, window)).otherwise(0),
        ),
    ).otherwise(0)


def text_metrics(text: Column, window: int = WINDOW_WORDS) -> Column:
    """Struct of word, symbol and repetition counts of a whole text; null counts as empty.

    Words are separated by ASCII white space.  ``word_chars``: code points in
    words; ``n_symbols``: characters such as ``#`` and ``|``; ``n_dup_lines``:
    lines with a word that equal an earlier line; ``n_repeat_words``: words in
    windows of ``window`` words that occur more than once in the text.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, r"[ \t-\r]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    return F.struct(
        bound(
            words,
            lambda w: F.struct(
                F.size(w).cast("long").alias("n_words"),
                F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
                _repeat_words(w, window).cast("long").alias("n_repeat_words"),
            ),
        ).alias("words"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    )


def measured(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with struct column ``quality``: the metrics and ``base_failed``."""
    m = F.col("_measured")
    failed = (m["words"]["n_words"] < MIN_WORDS) | (
        100 * m["words"]["n_repeat_words"] > MAX_REPEAT_PERCENT * m["words"]["n_words"]
    )
    return docs.withColumn("_measured", text_metrics(F.col(text_col))).withColumn(
        "quality",
        F.struct(
            m["words"]["n_words"].alias("n_words"),
            m["words"]["word_chars"].alias("word_chars"),
            m["n_symbols"].alias("n_symbols"),
            m["n_dup_lines"].alias("n_dup_lines"),
            m["words"]["n_repeat_words"].alias("n_repeat_words"),
            failed.alias("base_failed"),
        ),
    ).drop("_measured")


def host_rates(outcomes: DataFrame, host_col: str = "host", failed_col: str = "failed") -> DataFrame:
    """Documents, failures and shrunk failure rate of each host; documents without a host form one of their own.

    The beta prior has the mean and the between-host variance of all hosts
    (method of moments), so a host with few documents stays near the corpus rate.
    """
    hosts = outcomes.groupBy(F.col(host_col).alias("host")).agg(
        F.count(F.lit(1)).alias("documents"), F.sum(F.col(failed_col).cast("long")).alias("failures")
    )
    n, k = F.col("documents"), F.col("failures")
    total = hosts.agg(
        F.sum(n).alias("n"), F.sum(k).alias("k"), F.count(F.lit(1)).alias("hosts"), F.sum(k * k / n).alias("squares")
    ).first()
    if not total["n"]:
        return hosts.withColumn("failure_rate", F.lit(0.0))
    mean = total["k"] / total["n"]
    noise = mean * (1 - mean)
    between = total["squares"] / total["n"] - mean * mean - noise * total["hosts"] / total["n"]
    weight = min(max(noise / between - 1, 1.0), 1e6) if between > 0 else 1e6
    return hosts.withColumn("failure_rate", (k + mean * weight) / (n + weight))


def judged(rows: DataFrame, rates: DataFrame, host_col: str, limit: float = HOST_FAILURE_LIMIT) -> DataFrame:
    """Rows with ``host_rejected``: whether the shrunk failure rate of their host reaches ``limit``."""
    rejected = rates.where(F.col("failure_rate") >= limit).select(F.col("host").alias("_host"), F.lit(True).alias("_bad"))
    return (
        rows.join(rejected, F.col(host_col).eqNullSafe(F.col("_host")), "left")
        .withColumn("host_rejected", F.coalesce("_bad", F.lit(False)))
        .drop("_host", "_bad")
    )


def quality_verdicts(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source"
) -> DataFrame:
    """One row per document: id, metrics, ``base_failed``, ``host_rejected`` and ``kept``.

    Null and empty texts have no words and fail.  Rows that share an id are
    judged one by one; other columns of ``docs`` are ignored.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(host_col).alias("host"), F.col(text_col).alias("text"))
    rows = staged(measured(rows).select("doc_id", "host", "quality.*"), "quality")
    return judged(rows, host_rates(rows, failed_col="base_failed"), "host").withColumn(
        "kept", ~(F.col("base_failed") | F.col("host_rejected"))
    )


def good_documents(docs: DataFrame, text_col: str = "text", host_col: str = "source") -> DataFrame:
    """The rows of ``docs`` that pass the document rules and whose host is not rejected, columns unchanged."""
    columns = docs.columns
    rows = docs.select(F.struct(*columns).alias("row"), F.col(host_col).alias("host"), F.col(text_col).alias("text"))
    rated = staged(measured(rows.select("host", "text")).select("host", F.col("quality.base_failed").alias("failed")), "hosts")
    kept = judged(measured(rows).where(~F.col("quality.base_failed")), host_rates(rated), "host")
    return kept.where(~F.col("host_rejected")).select("row.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics and verdict of every document of the ``documents`` table."""
    return quality_verdicts(spark.read.parquet(f"{tables_dir}/documents.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "host_rejected",
    )
