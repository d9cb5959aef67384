"""Profiling of tables with unusual column names, and the full run written twice."""

import os
import tempfile

from helpers import assert_same_rows
from pyspark.sql import functions as F
from wardwatch.plans import batch, results
from wardwatch.sources.csv_files import read_result_csv
from wardwatch.streaming import checks


def test_streamed_versions_tell_null_from_text_and_keep_fields_apart(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up records: all of one admission, each different from the others, the last delivered twice.
    records = [(1, 7, None, "-"), (1, 7, "-", None), (1, 7, "", "ab"), (1, 7, "a", "b"), (1, 7, "ab", ""), (1, 7, "ab", "")]
    schema = "subject_id bigint, hadm_id bigint, insurance string, race string"
    spark.createDataFrame(records, schema).write.parquet(f"{folder}/in")
    stream = checks.read_stream(spark, f"{folder}/in", spark.read.parquet(f"{folder}/in").schema)
    checks.run(checks.start_admission_versions(stream, f"{folder}/out", f"{folder}/checkpoint"))
    assert [tuple(r) for r in checks.read_duplicate_admissions(spark, f"{folder}/out").collect()] == [(7, 1, 6, 5)]


def test_full_run_replaces_its_results_and_agrees_with_the_single_jobs(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = results.audit_full_run(spark, tables, folder).collect()
    again = results.audit_full_run(spark, tables, folder).collect()
    assert sorted(again) == sorted(first)

    single = {
        "discrepancy_log": results.discrepancy_log(spark, tables, f"{folder}/single"),
        "cohort_final": results.case_cohort_final(spark, tables, f"{folder}/single"),
        "care_unit_breakdown": batch.care_unit_breakdown(spark, tables),
        "age_breakdown": batch.age_breakdown(spark, tables),
        "admission_breakdown": batch.admission_breakdown(spark, tables),
        "model_data": batch.risk_scores(spark, tables),
    }
    counts = {r.result: r.n_rows for r in again}
    assert set(counts) == set(single) | {"logistic_regression_results"}
    for name, expected in single.items():
        written = read_result_csv(spark, f"{folder}/{name}", expected.schema)
        assert written.count() == counts[name], name
        assert_same_rows(written.collect(), expected.collect())

    odds = batch.risk_odds_ratios(spark, tables)
    limits = batch.risk_confidence_intervals(spark, tables)
    expected = odds.join(limits, "term")
    written = read_result_csv(spark, f"{folder}/logistic_regression_results", expected.schema)
    assert_same_rows(written.collect(), expected.collect(), rel_tol=1e-6)
    assert written.where(F.col("term").isNull()).count() == 0
