"""Physical plans: no Python UDFs, no Cartesian products, filters pushed to the scan."""

import contextlib
import io
import os

import pytest

from wardwatch.plans import batch

PLAN_JOBS = [
    "icu_cohort", "first_row_per_patient", "care_unit_breakdown", "age_breakdown", "admission_breakdown",
    "mortality_rate", "case_cohort", "case_cohort_final_rows", "cohort_flow", "excluded_by_quality",
    "missingness_all_tables", "quality_rule_counts", "admission_quality_flags", "stay_gap_hours",
    "duplicate_admissions", "patient_record_trace", "outcome_status", "risk_features", "table_shape",
    "admissions_current_version",
]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_plan_has_no_python_or_cartesian_steps(spark, data_dir, name):
    text = plan_text(getattr(batch, name)(spark, os.path.join(data_dir, "sf0.001")))
    for word in FORBIDDEN:
        assert word not in text, f"{name}: {word}"


def test_case_codes_reach_the_scan(spark, data_dir):
    text = plan_text(batch.case_diagnoses(spark, os.path.join(data_dir, "sf0.001")))
    assert "PushedFilters: [Or(And(EqualTo(icd_version,10),In(icd_code" in text
    assert "ReadSchema: struct<subject_id:bigint,hadm_id:bigint,icd_code:string,icd_version:int>" in text


def test_breakdown_reads_only_needed_columns(spark, data_dir):
    text = plan_text(batch.care_unit_breakdown(spark, os.path.join(data_dir, "sf0.001")))
    assert "ReadSchema: struct<subject_id:bigint,hadm_id:bigint,first_careunit:string,los:double>" in text
    assert "ReadSchema: struct<subject_id:bigint,hadm_id:bigint,hospital_expire_flag:int>" in text
