"""Every batch job with a DuckDB statement returns the statement's rows."""

import os

import pytest

from helpers import assert_same_rows, duck_columns, duck_rows
from wardwatch.plans import batch, results
from wardwatch.plans.reference_sql import statements

STATEMENTS = statements()
ORDERED = {
    "care_unit_breakdown", "age_breakdown", "admission_breakdown", "missingness", "missingness_all_tables",
    "value_counts", "table_preview", "discrepancy_summary", "cohort_flow", "cohort_flow_overhang", "report_breakdowns",
}


def _job(name):
    return getattr(results, name, None) or getattr(batch, name)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_reference_sql(spark, data_dir, name):
    tables = os.path.join(data_dir, "sf0.01")
    job = _job(name)(spark, tables)
    actual = [tuple(r) for r in job.collect()]
    expected = duck_rows(tables, STATEMENTS[name])
    assert job.columns == duck_columns(tables, STATEMENTS[name])
    assert_same_rows(actual, expected, ordered=name in ORDERED)


ODD_NAMES = [
    "first_row_per_patient", "discrepancy_log", "case_cohort", "cohort_flow", "missingness_all_tables",
    "admission_quality_flags", "quality_rule_counts", "column_summary", "stay_gap_hours", "duplicate_admissions",
    "icu_readmissions", "discrepancy_resolution", "case_incidence", "missed_case_codes", "mortality_after_discharge",
    "unit_discharge_quality", "case_associated_diagnoses", "conflicting_admissions", "stay_link_repair", "admission_history",
]
