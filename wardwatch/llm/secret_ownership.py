"""Secrets in texts, told apart by who has them.

Patterns find candidates in every text.  The hash of each candidate is counted
over the whole corpus: in how many repositories and with how many owners it
occurs.  A value that many owners share is a copied example; one that few have
looks live.  Only Spark's own functions run, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardwatch.sources.staging import staged

ASSIGN = (
    r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
MIN_ASSIGNED = 6
# Values with a form of their own, in the order in which spans that start together are listed.
FORMS = {
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
    "issued": r"gh[oprsu]_[A-Za-z0-9]{36,}|xox[abeprs]-[A-Za-z0-9-]{20,}|eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}",
    "random": r"[A-Za-z0-9+/]{32,}",
}
KINDS = ["assign", *FORMS]
BASE_KINDS = ["assign", "access", "hex"]
COPIED_OWNERS = 3
PLACEHOLDER = "<secret>"


def _found(text: Column, kind: str, pattern: str, group: int = 0) -> Column:
    """Matches of a pattern: kind, number, value, length and the length of the text before it since the last match."""
    match = F.lit(pattern)

    def rows(whole: Column) -> Column:
        values = F.regexp_extract_all(text, match, F.lit(group)) if group else whole
        gaps = F.transform(F.split(text, pattern, -1), F.char_length)
        return F.transform(
            F.arrays_zip(whole.alias("whole"), values.alias("value"), F.slice(gaps, F.lit(1), F.size(whole)).alias("gap")),
            lambda x, i: F.struct(
                F.lit(kind).alias("kind"),
                i.alias("number"),
                x["value"].alias("value"),
                F.char_length(x["whole"]).alias("length"),
                x["gap"].alias("gap"),
            ),
        )

    # The pattern runs once where nothing matches, which is nearly everywhere.
    none = F.array().cast("array<struct<kind:string,number:int,value:string,length:int,gap:int>>")
    return F.transform(
        F.array(F.regexp_extract_all(text, match, F.lit(0))), lambda m: F.when(F.size(m) > 0, rows(m)).otherwise(none)
    )[0]


def secret_candidates(docs: DataFrame, id_col: str, text_col: str, repository_col: str) -> DataFrame:
    """Spans of all patterns: row, key, doc_id, repository, kind, start, end (code points), value_hash.

    A document without any keeps one row with a null kind.  ``key`` depends on
    the id and the text alone.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    document = ["row", "key", "doc_id", "repository"]
    found = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.xxhash64(F.col(id_col), text).alias("key"),
        F.col(id_col).alias("doc_id"),
        F.col(repository_col).cast("string").alias("repository"),
        F.concat(_found(text, "assign", ASSIGN, 2), *(_found(text, *form) for form in FORMS.items())).alias("found"),
    ).select(*document, F.explode_outer("found").alias("x"))
    before = Window.partitionBy("row", "x.kind").orderBy("x.number")
    end = F.sum(F.col("x.gap") + F.col("x.length")).over(before)
    mixed = F.col("x.value").rlike("[0-9]") & F.col("x.value").rlike("[a-z]") & F.col("x.value").rlike("[A-Z]")
    good = (
        F.when(F.col("x.kind") == "assign", F.char_length("x.value") >= MIN_ASSIGNED)
        .when(F.col("x.kind") == "random", mixed)
        .otherwise(F.col("x.kind").isNotNull())
    )
    spans = found.withColumn("end", end).select(
        *document,
        *(
            F.when(good, column).alias(name)
            for name, column in {
                "kind": F.col("x.kind"),
                "start": F.col("end") - F.col("x.length"),
                "end": F.col("end"),
                "value_hash": F.sha2("x.value", 256),
            }.items()
        ),
    )
    return spans


def ownership(candidates: DataFrame) -> DataFrame:
    """Repositories and owners of each value; the owner is the part of a repository's name before its first slash."""
    places = candidates.where("value_hash is not null").select("value_hash", "repository").distinct()
    return places.groupBy("value_hash").agg(
        F.count(F.lit(1)).alias("repositories"),
        F.countDistinct(F.substring_index(F.coalesce("repository", F.lit("")), "/", 1)).alias("owners"),
    )


def secret_spans(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repository_col: str = "source"
) -> DataFrame:
    """One row per document: row, key, doc_id and ``spans`` (start, order, end, kind, repositories, copied).

    Passwords, access keys and long hexadecimal values always count, other forms
    where they overlap none of those.  A value of any kind is ``copied`` if at least
    COPIED_OWNERS owners have it.  Null and empty texts have no spans; a null
    repository is an owner of its own.
    """
    found = staged(secret_candidates(docs, id_col, text_col, repository_col), "secrets")
    base = F.col("kind").isin(BASE_KINDS)
    by_start = Window.partitionBy("row").orderBy("start", "end")
    last_end = F.max(F.when(base, F.col("end"))).over(by_start.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    next_start = F.min(F.when(base, F.col("start"))).over(by_start.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    free = (F.coalesce(last_end, F.lit(0)) <= F.col("start")) & (F.coalesce(next_start, F.col("end")) >= F.col("end"))
    owned = found.withColumn("free", free).join(ownership(found), "value_hash", "left")
    counts = base | F.col("free")
    span = F.struct(
        "start",
        F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).alias("order"),
        "end",
        "kind",
        "repositories",
        (F.col("owners") >= COPIED_OWNERS).alias("copied"),
    )
    return owned.groupBy("row", "key", "doc_id").agg(F.sort_array(F.collect_list(F.when(counts, span))).alias("spans"))


def without_secrets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repository_col: str = "source"
) -> DataFrame:
    """``docs`` with a placeholder for every secret that isn't a widely copied example; all rows and columns stay."""
    spans = secret_spans(docs, id_col, text_col, repository_col)
    live = F.filter("spans", lambda x: ~x["copied"])
    masks = spans.select(F.col("key").alias("_key"), live.alias("_live")).where(F.size("_live") > 0).dropDuplicates(["_key"])
    text = F.col("_text")

    def rest(start: Column, end: Column) -> Column:
        return F.when(end > start, F.substring(text, start.cast("int") + 1, (end - start).cast("int"))).otherwise("")

    # Overlapping secrets share one placeholder: each takes up where all earlier ones have ended.
    cut = F.aggregate(
        "_live",
        F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("parts")),
        lambda done, x: F.when(x["start"] < done["at"], F.struct(F.greatest(done["at"], x["end"]).alias("at"), done["parts"].alias("parts")))
        .otherwise(
            F.struct(
                x["end"].alias("at"),
                F.concat(done["parts"], F.array(rest(done["at"], x["start"]), F.lit(PLACEHOLDER))).alias("parts"),
            )
        ),
        lambda done: F.concat(F.array_join(done["parts"], ""), rest(done["at"], F.char_length(text).cast("long"))),
    )
    rows = docs.select(
        F.struct(*docs.columns).alias("_row"),
        F.col(text_col).alias("_text"),
        F.xxhash64(F.col(id_col), F.coalesce(F.col(text_col), F.lit(""))).alias("_key"),
    )
    masked = F.when(F.col("_live").isNull(), text).otherwise(cut)
    return rows.join(masks, "_key", "left").select(
        *(masked.alias(name) if name == text_col else F.col("_row")[name].alias(name) for name in docs.columns)
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts of the base kinds, a digest of their places, and all spans."""
    spans = secret_spans(spark.read.parquet(f"{tables_dir}/documents.parquet"))

    def listed(rows: Column) -> Column:
        return F.array_join(F.transform(rows, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda x: x["kind"].isin(*kinds))

    return spans.select(
        "doc_id",
        *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(listed(of(*BASE_KINDS)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda x: x["copied"])).cast("long").alias("n_copied"),
    )
