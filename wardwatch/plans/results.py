"""Audit jobs that write result files: the discrepancy log, the final case
cohort, the outcome analysis and the full run that chains them.

Results are written as CSV folders (header, ISO timestamps, TRUE/FALSE,
NA for missing) under an output folder, each replacing its earlier version.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardwatch.operators import cohorts, outcomes, quality, risk
from wardwatch.session import output_dir
from wardwatch.sources.csv_files import read_result_csv, write_result_csv
from wardwatch.sources.tables import read_tables

CASE_COHORT_SCHEMA = T.StructType(
    [
        T.StructField("subject_id", T.LongType()),
        T.StructField("hadm_id", T.LongType()),
        T.StructField("icd_code", T.StringType()),
        T.StructField("icd_version", T.IntegerType()),
        T.StructField("gender", T.StringType()),
        T.StructField("anchor_age", T.IntegerType()),
        T.StructField("admittime", T.TimestampNTZType()),
        T.StructField("dischtime", T.TimestampNTZType()),
        T.StructField("deathtime", T.TimestampNTZType()),
        T.StructField("admission_type", T.StringType()),
        T.StructField("admission_location", T.StringType()),
        T.StructField("discharge_location", T.StringType()),
        T.StructField("hospital_expire_flag", T.IntegerType()),
        T.StructField("race", T.StringType()),
        T.StructField("marital_status", T.StringType()),
        T.StructField("insurance", T.StringType()),
        T.StructField("stay_id", T.LongType()),
        T.StructField("first_careunit", T.StringType()),
        T.StructField("intime", T.TimestampNTZType()),
        T.StructField("outtime", T.TimestampNTZType()),
        T.StructField("los", T.DoubleType()),
        T.StructField("hospital_los", T.DoubleType()),
        T.StructField("in_hospital_death", T.BooleanType()),
    ]
)

RESULT_COUNT_SCHEMA = "result string, n_rows bigint"


def _out(spark: SparkSession, out_dir: str | None) -> str:
    return (out_dir or output_dir(spark)).rstrip("/")


def write_discrepancy_log(tables: dict[str, DataFrame], out_dir: str) -> tuple[DataFrame, int]:
    """Build, number and write the log; return (numbered log, rows written)."""
    entries = quality.log_entries(tables["icustays"], tables["admissions"])
    log = quality.discrepancy_log(entries)
    return log, write_result_csv(log, f"{out_dir}/discrepancy_log")


def write_case_cohort(tables: dict[str, DataFrame], entries: DataFrame, out_dir: str) -> tuple[DataFrame, int]:
    """Build the final case cohort, excluding High subjects of ``entries`` (log rows), and write it.

    Returns (final cohort, rows written).
    """
    cases = cohorts.case_diagnoses(tables["diagnoses"])
    cohort = cohorts.case_cohort(cases, tables["patients"], tables["admissions"], tables["icustays"])
    final = cohorts.apply_exclusions(cohort, cohorts.flagged_subjects(entries))
    return final, write_result_csv(final, f"{out_dir}/cohort_final")


def write_outcome_analysis(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Build the ICU cohort, write the three breakdowns, the model table and the scored rows.

    The ICU cohort and its one-row-per-patient form are persisted because
    every result reads them; the model is fitted once.
    """
    icu = cohorts.icu_cohort(tables["icustays"], tables["admissions"], tables["patients"]).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    patients = cohorts.first_row_per_patient(icu).persist(StorageLevel.MEMORY_AND_DISK)
    features = risk.risk_features(patients).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model_rows = risk.complete_rows(features).persist(StorageLevel.MEMORY_AND_DISK)
        fit = risk.fit_logistic(model_rows)
        limits = risk.profile_limits(model_rows, fit)
        model_rows.unpersist()
        coef = risk.odds_ratio_table(spark, fit).join(risk.confidence_table(spark, limits), ["term"], "inner")
        order = F.array_position(F.array(*[F.lit(t) for t in risk.TERMS]), F.col("term"))
        coef = coef.orderBy(order)
        results = {
            "care_unit_breakdown": outcomes.care_unit_breakdown(icu),
            "age_breakdown": outcomes.age_breakdown(patients),
            "admission_breakdown": outcomes.admission_breakdown(patients),
            "logistic_regression_results": coef,
            "model_data": risk.score(features, fit),
        }
        counts = [(name, write_result_csv(df, f"{out_dir}/{name}")) for name, df in results.items()]
        return spark.createDataFrame(counts, RESULT_COUNT_SCHEMA)
    finally:
        features.unpersist()
        patients.unpersist()
        icu.unpersist()


def discrepancy_log(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the stay-window and completeness checks and write the numbered log."""
    out = _out(spark, out_dir)
    log, _ = write_discrepancy_log(read_tables(spark, tables_dir), out)
    return read_result_csv(spark, f"{out}/discrepancy_log", log.schema)


def unit_query_lists(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one list of open discrepancies per care unit, in place of those of an earlier run."""
    tables = read_tables(spark, tables_dir, ("icustays", "admissions"))
    entries = quality.log_entries(tables["icustays"], tables["admissions"])
    lists = quality.unit_query_lists(entries, tables["icustays"])
    path = f"{_out(spark, out_dir)}/unit_query_lists"
    # The folder's name is a copy, so that the unit keeps its exact text.
    lists.withColumn("list", F.col("care_unit")).write.mode("overwrite").partitionBy("list").parquet(path)
    return spark.read.schema(lists.schema).parquet(path).select(*lists.columns)


def case_cohort_final(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the adult case cohort without High-severity patients and write it."""
    tables = read_tables(spark, tables_dir)
    entries = quality.log_entries(tables["icustays"], tables["admissions"])
    out = _out(spark, out_dir)
    write_case_cohort(tables, entries, out)
    return read_result_csv(spark, f"{out}/cohort_final", CASE_COHORT_SCHEMA)


def outcome_analysis(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the five analysis results and return their row counts."""
    return write_outcome_analysis(spark, read_tables(spark, tables_dir), _out(spark, out_dir))


def audit_full_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quality log, case cohort and outcome analysis in dependency order; seven results written.

    The cohort reads the High subjects of this run's numbered log, which
    rests on the log's reliable checkpoint, so the stay-window join is not
    run a second time.  Each result is written in overwrite mode, so a rerun
    replaces every file.
    """
    out = _out(spark, out_dir)
    tables = read_tables(spark, tables_dir)
    log, n_log = write_discrepancy_log(tables, out)
    _, n_final = write_case_cohort(tables, log, out)
    analysis = write_outcome_analysis(spark, tables, out)
    first = [("discrepancy_log", n_log), ("cohort_final", n_final)]
    return spark.createDataFrame(first, RESULT_COUNT_SCHEMA).unionByName(analysis)


def results_csv_round_trip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the final case cohort as CSV and read it back with the declared schema."""
    path = f"{_out(spark, out_dir)}/cohort_final_round_trip"
    tables = read_tables(spark, tables_dir)
    entries = quality.log_entries(tables["icustays"], tables["admissions"])
    cases = cohorts.case_diagnoses(tables["diagnoses"])
    cohort = cohorts.case_cohort(cases, tables["patients"], tables["admissions"], tables["icustays"])
    write_result_csv(cohorts.apply_exclusions(cohort, cohorts.flagged_subjects(entries)), path)
    return read_result_csv(spark, path, CASE_COHORT_SCHEMA)
