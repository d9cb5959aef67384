"""Streaming audit checks: stateless filters, stream-static joins and running state.

Each ``start_*`` function starts a query and returns it; ``run_*`` functions
drive a query over everything available (``availableNow``) and wait for it.
Outputs are Parquet folders; ``read_*`` functions turn the output into the
final result.

Stateful queries (per-id counts, running null counts, the High subject set)
keep state in the state store; on a cluster set
``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider
so that state larger than memory spills to local disk and is checkpointed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from wardwatch.functions.expressions import named, rnd
from wardwatch.operators import cohorts, quality


def read_stream(spark: SparkSession, source_dir: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """A Parquet folder as an append-only stream; each new file is read once."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _append(df: DataFrame, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Append to a Parquet folder; the file sink's log makes each batch land once."""
    return (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(out_dir)
    )


def _versioned(df: DataFrame, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Write the rows an aggregation updated in each batch to ``batch_id=<n>``.

    A replayed batch overwrites its own folder, so a restart never doubles
    rows; the latest value of a key is the one from its highest batch.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    return (
        df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
    )


def run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --- stateless ------------------------------------------------------------------------------


def start_missing_discharge_log(admissions: DataFrame, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Medium completeness entries for streamed admissions without a discharge location."""
    return _append(quality.missing_field_entries(admissions), out_dir, checkpoint)


def start_case_diagnoses(diagnoses: DataFrame, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Streamed diagnosis rows carrying an exact case code."""
    return _append(cohorts.case_diagnoses(diagnoses), out_dir, checkpoint)


def start_stay_window_check(icustays: DataFrame, admissions: DataFrame, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Streamed ICU stays outside the window of a static admission, with both gaps.

    Each micro-batch is joined to the static admissions on hadm_id; the
    planner broadcasts the static side only when its size allows.
    """
    return _append(quality.stay_window_pairs(icustays, admissions), out_dir, checkpoint)


# --- stateful -------------------------------------------------------------------------------


def start_high_severity_subjects(icustays: DataFrame, admissions: DataFrame, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Patients with a High stay-window entry; each emitted once as it first qualifies.

    State is one key per patient already emitted (streaming de-duplication).
    """
    pairs = quality.stay_window_pairs(icustays, admissions)
    high = pairs.where(
        (F.col("gap_hours_intime") < -quality.GAP_HOURS) | (F.col("gap_hours_outtime") < -quality.GAP_HOURS)
    )
    return _append(high.select("subject_id").dropDuplicates(["subject_id"]), out_dir, checkpoint)


def start_admission_versions(admissions: DataFrame, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Running delivery counts per distinct whole admission row (a version).

    The state keeps a digest of the row instead of the row.  Each field goes in
    with its length, so that fields can't run into each other, and null differs
    from every text.
    """
    texts = [named(c).cast("string") for c in admissions.columns]
    fields = [F.coalesce(F.concat(F.char_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    version = F.sha2(F.concat(*fields), 256).alias("version")
    counts = admissions.groupBy("hadm_id", "subject_id", version).agg(F.count(F.lit(1)).alias("n_deliveries"))
    return _versioned(counts, out_dir, checkpoint)


def read_duplicate_admissions(spark: SparkSession, out_dir: str) -> DataFrame:
    """Admission ids delivered more than once, with deliveries and distinct versions.

    Counts only grow, so the latest count of a version is its maximum.
    """
    versions = spark.read.parquet(out_dir).groupBy("hadm_id", "subject_id", "version").agg(F.max("n_deliveries").alias("n"))
    per_id = versions.groupBy("hadm_id").agg(
        F.min("subject_id").alias("subject_id"),
        F.sum("n").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_versions"),
    )
    return per_id.where(F.col("n_rows") > 1).select("hadm_id", "subject_id", "n_rows", "n_versions")


def start_missingness_counts(table: DataFrame, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Running row count and null count of every column (a one-row global aggregate)."""
    counts = table.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(named(c).isNull()).alias(c) for c in table.columns],
    )
    return _versioned(counts, out_dir, checkpoint)


def read_missingness_counts(spark: SparkSession, out_dir: str, columns: list[str], table_name: str) -> DataFrame:
    """The latest running counts as missingness rows, most missing first, ties in column order."""
    raw = spark.read.parquet(out_dir)
    latest = raw.orderBy(F.desc("batch_id")).limit(1)
    stacked = [x for i, c in enumerate(columns) for x in (F.lit(i), F.lit(c), named(c))]
    long = latest.select("__rows", F.stack(F.lit(len(columns)), *stacked).alias("__pos", "variable", "n_missing"))
    return (
        long.where(F.col("n_missing") > 0)
        .select(
            "variable",
            F.col("n_missing").cast("bigint").alias("n_missing"),
            F.lit(table_name).alias("table_name"),
            rnd(F.lit(100.0) * F.col("n_missing") / F.col("__rows"), 1).alias("pct_missing"),
            "__pos",
        )
        .orderBy(F.desc("n_missing"), "__pos")
        .drop("__pos")
    )


def read_output(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rows an append query committed (the file sink's log is honoured)."""
    return spark.read.parquet(out_dir)

