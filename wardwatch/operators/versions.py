"""Re-delivered records: exact de-duplication, keyed merges and current versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardwatch.sources.staging import drop_staged, staged


def drop_exact_copies(df: DataFrame) -> DataFrame:
    """One row per distinct whole row; nulls equal nulls, text compared exactly.

    A hash aggregate over all columns, combined map-side, so a heavily
    repeated row is collapsed before it is shuffled.
    """
    return df.distinct()


def one_row_per_key(df: DataFrame, key: str, prefer: Sequence[Column] = (), count_col: str | None = None) -> DataFrame:
    """Keep one row per ``key``: the smallest by ``prefer``, then by the whole row.

    The choice is deterministic, so merging the same delivery twice gives the
    same table.  A hash aggregate of the minimum row struct, combined map-side.
    With ``count_col``, each kept row also carries its key's row count from
    the same aggregate.
    """
    rest = [c for c in df.columns if c != key]
    fields = [p.alias(f"__p{i}") for i, p in enumerate(prefer)]
    packed = F.struct(*fields, *[F.col(f"`{c}`") for c in rest])
    counted = [F.count(F.lit(1)).alias(count_col)] if count_col else []
    kept = df.groupBy(key).agg(F.min(packed).alias("__row"), *counted)
    return kept.select(key, *[F.col(f"__row.`{c}`").alias(c) for c in rest], *([count_col] if count_col else [])).select(
        *df.columns, *([count_col] if count_col else [])
    )


def merge_delivery(target: DataFrame, delivery: DataFrame, key: str) -> DataFrame:
    """Upsert ``delivery`` into ``target`` by ``key``: new keys are inserted, existing rows replaced.

    Target rows whose key the delivery carries are removed with an anti join
    on the delivery's key set, and the delivery's rows (one per key) are
    appended.  Reapplying a delivery leaves the target unchanged.  Rows
    without a key replace nothing: target ones stay, and a delivery's ones
    are added unless the same whole row is already there.
    """
    has_key = F.col(key).isNotNull()
    incoming = one_row_per_key(delivery.where(has_key), key)
    kept = target.join(incoming.select(key), [key], "left_anti").select(*target.columns)
    unkeyed = target.where(~has_key).select(*target.columns)
    added = delivery.where(~has_key).select(*target.columns).subtract(unkeyed)
    return kept.unionByName(incoming).unionByName(added)


def merge_deliveries(target: DataFrame, deliveries: DataFrame, key: str, order_col: str) -> DataFrame:
    """Apply many deliveries in ascending ``order_col`` at once; the result equals
    merging them one after another with ``merge_delivery``.

    Each key ends with the row of the latest delivery that carries it (one
    row per key within a delivery, chosen as ``one_row_per_key`` does), or
    keeps its target row when no delivery carries it.  One hash aggregate
    of (delivery order, row) per key replaces one shuffle of the whole target
    per delivery; partial aggregation collapses a hot key before the shuffle.
    Rows without a key are handled as ``merge_delivery`` does: target ones
    stay, and each distinct delivery row not already in the target is added.
    """
    cols = target.columns
    rest = [c for c in cols if c != key]
    has_key = F.col(key).isNotNull()
    newest_first = F.lit(0) - F.col(order_col).cast("long")
    tagged = target.where(has_key).select(
        *cols, F.lit(1).alias("__from_target"), F.lit(None).cast("long").alias("__minus_order")
    ).unionByName(deliveries.where(has_key).select(*cols, F.lit(0).alias("__from_target"), newest_first.alias("__minus_order")))
    # Delivery rows (flag 0) sort before target rows; among deliveries the latest
    # (most negative) wins; within one delivery the smallest whole row wins.
    packed = F.struct(F.col("__from_target"), F.col("__minus_order"), *[F.col(f"`{c}`") for c in rest])
    kept = tagged.groupBy(key).agg(F.min(packed).alias("__row"))
    merged = kept.select(key, *[F.col(f"__row.`{c}`").alias(c) for c in rest]).select(*cols)
    unkeyed = target.where(~has_key).select(*cols)
    added = deliveries.where(~has_key).select(*cols).subtract(unkeyed)
    return merged.unionByName(unkeyed).unionByName(added)


def merge_into_table(path: str, delivery: DataFrame, key: str, part: str, held: set | None = None) -> None:
    """Merge ``delivery`` by ``key`` into the Parquet table at ``path``, which is stored by column ``part``.

    A delivery of new keys alone is appended.  Otherwise the parts that its rows
    belong to, and those that hold earlier rows of its keys, are rewritten, and no
    others; finding them reads the key column alone, and is left out if the caller names
    those parts in ``held``.  The merged rows are written in
    full before they replace anything, and merging the same delivery again changes
    nothing, so an interrupted merge can be repeated.
    """
    stored = delivery.sparkSession.read.schema(delivery.schema)
    if held is None:
        keys = delivery.select(F.col(key).alias("__key")).distinct()
        held = {row[0] for row in stored.parquet(path).join(keys, F.col(key).eqNullSafe(F.col("__key")), "left_semi").select(part).distinct().collect()}
    if not held:
        merge_delivery(delivery.where(F.lit(False)), delivery, key).write.mode("append").partitionBy(part).parquet(path)
        return
    touched = held | {row[0] for row in delivery.select(part).distinct().collect()}
    inside = F.col(part).isin([x for x in touched if x is not None]) | (F.col(part).isNull() & F.lit(None in touched))
    merged = staged(merge_delivery(stored.parquet(path).where(inside), delivery, key), "merged")
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(part).parquet(path)
    filled = {row[0] for row in merged.select(part).distinct().collect()}
    for emptied in (x for x in touched if x is not None and x not in filled):
        # A part that lost its last row to another one keeps a file without rows.
        merged.drop(part).limit(0).write.mode("overwrite").parquet(f"{path}/{part}={emptied}")
    drop_staged(merged)


def _parts_replaced(deliveries: DataFrame, key: str, order_col: str) -> dict[object, set]:
    """For each delivery that brings keys again, the earlier deliveries that brought them last before it."""
    keyed = deliveries.where(F.col(key).isNotNull() & F.col(order_col).isNotNull()).select(key, order_col)
    again = keyed.groupBy(key).agg(F.min(order_col).alias("__first"), F.max(order_col).alias("__last")).where("__first < __last")
    before = F.lag(order_col).over(Window.partitionBy(key).orderBy(order_col)).alias("__before")
    steps = keyed.join(again, key, "left_semi").distinct().select(order_col, before).where("__before is not null").distinct()
    found: dict[object, set] = {}
    for order, earlier in steps.collect():
        found.setdefault(order, set()).add(earlier)
    return found


def apply_deliveries(deliveries: DataFrame, path: str, key: str, order_col: str) -> DataFrame:
    """Store a table at ``path`` and merge every delivery into it, in ascending ``order_col``.

    Rows of equal ``order_col`` are one delivery.  A table of an earlier run at
    ``path`` is replaced.  The table starts empty, so one pass over the deliveries tells
    which parts each of them will find its keys in; no merge searches the table for them.
    """
    spark = deliveries.sparkSession
    columns = [c for c in deliveries.columns if c != order_col]
    schema = deliveries.select(*columns, order_col).schema
    apart = staged(deliveries, "deliveries", [order_col]).select(schema.names)
    orders = sorted(row[0] for row in apart.select(order_col).distinct().collect() if row[0] is not None)
    first, *later = [apart.where(F.col(order_col) == order) for order in orders] or [apart]
    merge_delivery(spark.createDataFrame([], schema), first, key).write.mode("overwrite").partitionBy(order_col).parquet(path)
    replaced = _parts_replaced(apart, key, order_col) if later else {}
    for order, delivery in zip(orders[1:], later, strict=True):
        merge_into_table(path, delivery, key, order_col, replaced.get(order, set()))
    drop_staged(apart)
    return spark.read.schema(schema).parquet(path)


def version_history(deliveries: DataFrame, key: str = "hadm_id", order_col: str = "delivery_seq") -> DataFrame:
    """Every version of each record, with the deliveries between which it was valid.

    A delivery is a new version if it differs in any column from the one just
    before it; null equals null.  ``changed_columns`` names the columns that differ,
    null for the first version.  Contents that return after a change are a new version.
    """
    columns = [c for c in deliveries.columns if c != order_col]
    record = Window.partitionBy(key).orderBy(order_col)
    before = F.lag(F.struct(*columns)).over(record)
    changed = F.concat_ws(",", *[F.when(~F.col(c).eqNullSafe(F.col("before")[c]), F.lit(c)) for c in columns])
    compared = deliveries.withColumn("before", before).withColumn(
        "changed_columns", F.when(F.col("before").isNotNull(), changed)
    )
    return compared.where("changed_columns is null or changed_columns != ''").select(
        F.row_number().over(record).cast("bigint").alias("version_no"),
        F.col(order_col).alias("valid_from_seq"),
        F.lead(order_col).over(record).alias("valid_to_seq"),
        "changed_columns", *columns,
    )


def new_versions(stored: DataFrame, deliveries: DataFrame, key: str = "hadm_id", order_col: str = "delivery_seq") -> DataFrame:
    """The rows of ``deliveries`` that a history with the rows ``stored`` lacks."""
    touched = stored.join(deliveries.select(key).distinct(), key, "left_semi")
    # A delivery that is stored already is the same in both, so either may stay.  Dealt by key,
    # the rows move once for both the removal of copies and the comparison in order.
    both = touched.unionByName(deliveries).repartition(key).dropDuplicates([key, order_col])
    versions = version_history(both, key, order_col).withColumnRenamed("valid_from_seq", order_col).select(deliveries.columns)
    return versions.join(touched.select(key, order_col), [key, order_col], "left_anti").select(deliveries.columns)


def extend_history(path: str, deliveries: DataFrame, key: str = "hadm_id", order_col: str = "delivery_seq") -> None:
    """Add the new versions among ``deliveries`` to the history stored at ``path``.

    The stored table holds the versions' contents and first deliveries alone, so it
    only ever grows: no stored row is changed when a later version ends it.
    ``read_history`` adds the numbers, ends and changes.  Deliveries of one record must be
    applied in their order; applying some again changes nothing.
    """
    stored = deliveries.sparkSession.read.schema(deliveries.schema).parquet(path)
    new_versions(stored, deliveries, key, order_col).write.mode("append").parquet(path)


def start_history(path: str, deliveries: DataFrame, key: str = "hadm_id", order_col: str = "delivery_seq") -> None:
    """Store the versions among the first ``deliveries`` at ``path``, in place of an earlier table there."""
    versions = version_history(deliveries, key, order_col).withColumnRenamed("valid_from_seq", order_col)
    versions.select(deliveries.columns).write.mode("overwrite").parquet(path)


def read_history(spark: SparkSession, path: str, key: str = "hadm_id", order_col: str = "delivery_seq") -> DataFrame:
    """The history stored at ``path``, as ``version_history`` returns it."""
    return version_history(spark.read.parquet(path), key, order_col)


def current_versions(df: DataFrame, key: str = "hadm_id") -> DataFrame:
    """Resolve each key to one current record, with the number of distinct versions.

    The extracts carry no delivery order, so the corrected record is taken to
    be the most complete one (fewest null fields), then the one with the
    latest discharge time, then the smallest whole row.  A record without a
    key cannot be matched to other deliveries, so each distinct one is kept
    as its own single version.
    """
    distinct = drop_exact_copies(df)
    n_null = sum((F.col(f"`{c}`").isNull().cast("int") for c in df.columns), F.lit(0))
    prefer = [n_null, F.col("dischtime").isNull(), F.timestamp_diff("MICROSECOND", F.col("dischtime"), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))]
    keyed = one_row_per_key(distinct.where(F.col(key).isNotNull()), key, prefer, count_col="n_versions")
    unkeyed = distinct.where(F.col(key).isNull()).withColumn("n_versions", F.lit(1).cast("bigint"))
    return keyed.unionByName(unkeyed)
