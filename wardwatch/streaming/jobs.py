"""Streaming jobs: run a check over everything in a source folder and return its result.

Each job starts its query with ``availableNow``, waits for it and reads the
sink.  Called again with the same folders after new files arrived, it
resumes from the checkpoint: old files are not read twice and committed
output is not written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardwatch.sources.tables import ADMISSIONS_SCHEMA, DIAGNOSES_SCHEMA, ICUSTAYS_SCHEMA
from wardwatch.streaming import checks


def missing_discharge_log(spark: SparkSession, admissions_dir: str, out_dir: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    stream = checks.read_stream(spark, admissions_dir, ADMISSIONS_SCHEMA, files_per_batch)
    checks.run(checks.start_missing_discharge_log(stream, out_dir, checkpoint))
    return checks.read_output(spark, out_dir)


def case_diagnoses(spark: SparkSession, diagnoses_dir: str, out_dir: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    stream = checks.read_stream(spark, diagnoses_dir, DIAGNOSES_SCHEMA, files_per_batch)
    checks.run(checks.start_case_diagnoses(stream, out_dir, checkpoint))
    return checks.read_output(spark, out_dir)


def stay_window_check(spark: SparkSession, icustays_dir: str, admissions: DataFrame, out_dir: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    stream = checks.read_stream(spark, icustays_dir, ICUSTAYS_SCHEMA, files_per_batch)
    checks.run(checks.start_stay_window_check(stream, admissions, out_dir, checkpoint))
    return checks.read_output(spark, out_dir)


def high_severity_subjects(spark: SparkSession, icustays_dir: str, admissions: DataFrame, out_dir: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    stream = checks.read_stream(spark, icustays_dir, ICUSTAYS_SCHEMA, files_per_batch)
    checks.run(checks.start_high_severity_subjects(stream, admissions, out_dir, checkpoint))
    return checks.read_output(spark, out_dir)


def duplicate_admissions(spark: SparkSession, admissions_dir: str, out_dir: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    stream = checks.read_stream(spark, admissions_dir, ADMISSIONS_SCHEMA, files_per_batch)
    checks.run(checks.start_admission_versions(stream, out_dir, checkpoint))
    return checks.read_duplicate_admissions(spark, out_dir)


def missingness_counts(spark: SparkSession, admissions_dir: str, out_dir: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    stream = checks.read_stream(spark, admissions_dir, ADMISSIONS_SCHEMA, files_per_batch)
    checks.run(checks.start_missingness_counts(stream, out_dir, checkpoint))
    return checks.read_missingness_counts(spark, out_dir, ADMISSIONS_SCHEMA.fieldNames(), "admissions")
