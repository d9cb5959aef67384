"""Approximate variants within their stated bounds, report tables against their
sources, the held-out model check against NumPy, and written analysis results."""

import math
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, numpy_fit
from wardwatch.operators import profiling
from wardwatch.plans import batch, results
from wardwatch.sources.csv_files import read_result_csv
from wardwatch.sources.tables import read_tables


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _rank_window_ok(lt, le, target, n, slack=0.01):
    """Some rank in lt+1..le lies within slack * n of the target rank."""
    lo, hi = lt + 1, le
    nearest = min(max(target, lo), hi)
    return abs(nearest - target) <= slack * n + 1e-9


def test_approximate_patient_counts_within_two_percent(spark, tables):
    exact = batch.case_counts(spark, tables).first()
    approx = batch.case_patients_approx(spark, tables).first()
    assert approx["n_rows"] == exact["n_rows"]
    assert abs(approx["n_patients"] - exact["n_patients"]) <= 0.02 * exact["n_patients"]
    exact = batch.icu_cohort_size(spark, tables).first()
    approx = batch.icu_cohort_size_approx(spark, tables).first()
    assert approx["n_stays"] == exact["n_stays"]
    assert abs(approx["n_patients"] - exact["n_patients"]) <= 0.02 * exact["n_patients"]


def test_approximate_median_stay_lies_near_the_middle_rank(spark, tables):
    exact = batch.los_summary(spark, tables).first()
    approx = batch.los_summary_approx(spark, tables).first()
    for name in ("mean_icu_los", "min_icu_los", "max_icu_los"):
        assert approx[name] == exact[name]
    los = np.sort(np.array([r[0] for r in batch.icu_cohort(spark, tables).select("los").collect() if r[0] is not None]))
    n = len(los)
    # The median is reported to 2 decimals: any value rounding to it may be the chosen one.
    candidates = np.nonzero(np.abs(np.round(los, 2) - approx["median_icu_los"]) < 1e-9)[0]
    assert len(candidates) > 0
    assert min(abs((i + 1) - n / 2) for i in candidates) <= 0.01 * n + 1


def test_approximate_quartiles_lie_near_their_ranks(spark, tables):
    exact = {(r["table_name"], r["column_name"]): r for r in batch.column_summary(spark, tables).collect()}
    approx = batch.column_summary_approx(spark, tables).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[(r["table_name"], r["column_name"])]
        for name in ("kind", "n_missing", "min_value", "max_value"):
            assert r[name] == e[name], (r, e)
        if e["mean"] is None:
            assert r["mean"] is None
        else:
            assert math.isclose(r["mean"], e["mean"], rel_tol=1e-9)
    data = read_tables(spark, tables)
    checked = 0
    for r in approx:
        if r["kind"] == "text" or r["median"] is None:
            assert r["q1"] is None and r["median"] is None and r["q3"] is None
            continue
        df = data[r["table_name"]]
        v = profiling.as_number(r["column_name"], df.schema[r["column_name"]].dataType)
        aggs = [F.count(v).alias("n")]
        for name in ("q1", "median", "q3"):
            aggs += [F.count_if(v < F.lit(r[name])).alias(f"{name}_lt"), F.count_if(v <= F.lit(r[name])).alias(f"{name}_le")]
        c = df.agg(*aggs).first()
        for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            assert c[f"{name}_le"] > c[f"{name}_lt"], f"{r['column_name']} {name} is not a value of the column"
            assert _rank_window_ok(c[f"{name}_lt"], c[f"{name}_le"], p * c["n"], c["n"]), (r, dict(c.asDict()))
        checked += 1
    assert checked > 10


def test_table_structure_lists_columns_in_order(spark):
    # Made-up rows for the test.
    people = spark.createDataFrame([(1, "F", None), (2, None, 3.5)], "id bigint, sex string, score double")
    codes = spark.createDataFrame([("0389",)], "code string")
    rows = profiling.table_structure({"people": people, "codes": codes}).collect()
    got = {(r["table_name"], r["column_name"]): r for r in rows}
    assert len(rows) == 4
    assert [got[("people", c)]["position"] for c in ("id", "sex", "score")] == [1, 2, 3]
    assert got[("people", "id")]["data_type"] == "bigint"
    assert got[("people", "score")]["data_type"] == "double"
    assert got[("codes", "code")]["data_type"] == "string"
    assert got[("codes", "code")]["first_values"] == "0389"
    assert sorted(got[("people", "sex")]["first_values"].split(", ")) == ["F", "NA"]


def test_report_predictors_relabel_the_model_table(spark, tables):
    odds = {r["term"]: r for r in batch.risk_odds_ratios(spark, tables).collect()}
    limits = {r["term"]: r for r in batch.risk_confidence_intervals(spark, tables).collect()}
    labels = {
        "Age (per year)": "age",
        "Emergency admission": "emergency",
        "Female sex": "female",
        "ICU length of stay (per day)": "los",
    }
    rows = batch.report_predictors(spark, tables).collect()
    assert sorted(r["predictor"] for r in rows) == sorted(labels)
    for r in rows:
        o, c = odds[labels[r["predictor"]]], limits[labels[r["predictor"]]]
        assert (r["odds_ratio"], r["std_error"], r["z_statistic"], r["p_value"]) == (
            o["estimate"], o["std_error"], o["statistic"], o["p_value"]
        )
        assert (r["ci_low"], r["ci_high"]) == (c["conf_low"], c["conf_high"])
        assert r["significant"] == ("Yes" if o["p_value"] < 0.05 else "No")


def test_report_metrics_show_the_computed_figures(spark, tables):
    m = batch.mortality_rate(spark, tables).first()
    s = batch.los_summary(spark, tables).first()
    o = batch.observed_expected(spark, tables).first()

    def text(v, digits=None):
        if v is None:
            return "NA"
        return f"{v:.{digits}f}" if digits is not None else str(v)

    pct = "NA" if m["mortality_pct"] is None else f"{m['mortality_pct']:.1f}%"
    expected = [
        text(m["total_patients"]), text(m["deaths"]), text(m["survival"]), pct,
        text(s["mean_icu_los"], 2), text(s["median_icu_los"], 2), text(s["min_icu_los"], 2), text(s["max_icu_los"], 2),
        text(o["observed"]), text(o["expected"], 1), text(o["oe_ratio"], 2),
    ]
    rows = sorted(batch.report_metrics(spark, tables).collect(), key=lambda r: r["metric_no"])
    assert [r["metric_no"] for r in rows] == list(range(1, 12))
    assert [r["value"] for r in rows] == expected


def test_report_case_profile_has_nine_fields_per_case(spark, tables):
    final = batch.case_cohort_final_rows(spark, tables)
    profile = batch.report_case_profile(spark, tables)
    n = final.count()
    assert profile.count() == 9 * n
    per_case = profile.groupBy("case_no", "subject_id", "hadm_id").agg(
        F.count(F.lit(1)).alias("k"), F.min("field_no").alias("lo"), F.max("field_no").alias("hi")
    )
    assert per_case.count() == n
    assert per_case.where("k != 9 or lo != 1 or hi != 9").count() == 0
    assert sorted(r["case_no"] for r in per_case.collect()) == list(range(1, n + 1))


def test_holdout_validation_matches_numpy(spark, tables):
    rows = [
        r for r in batch.risk_features(spark, tables).collect()
        if all(r[c] is not None for c in ("death", "age", "emergency", "female", "los"))
    ]
    ids = np.array([r["subject_id"] for r in rows])
    x = np.array([[1.0, r["age"], r["emergency"], r["female"], r["los"]] for r in rows])
    y = np.array([float(r["death"]) for r in rows])
    derive = ids % 2 == 0
    beta, _ = numpy_fit(x[derive], y[derive])
    p = 1 / (1 + np.exp(-x @ beta))
    got = {r["split"]: r for r in batch.risk_holdout_validation(spark, tables).collect()}
    for split, mask in (("derivation", derive), ("validation", ~derive)):
        r, ys, ps = got[split], y[mask], p[mask]
        assert r["n_patients"] == mask.sum() and r["observed"] == int(ys.sum())
        assert math.isclose(r["expected"], round(ps.sum(), 1), rel_tol=1e-3)
        assert math.isclose(r["oe_ratio"], round(ys.sum() / ps.sum(), 2), rel_tol=1e-3)
        deaths, survivors = ps[ys == 1], ps[ys == 0]
        pairs = (deaths[:, None] > survivors[None, :]).sum() + 0.5 * (deaths[:, None] == survivors[None, :]).sum()
        assert math.isclose(r["c_statistic"], round(pairs / (len(deaths) * len(survivors)), 3), rel_tol=1e-3)
    assert got["derivation"]["oe_ratio"] == 1.0


def test_outcome_analysis_writes_each_result_whole(spark, tables):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    counts = {r["result"]: r["n_rows"] for r in results.outcome_analysis(spark, tables, out_dir=out).collect()}
    unit = batch.care_unit_breakdown(spark, tables)
    expected = {
        "care_unit_breakdown": unit.count(),
        "age_breakdown": batch.age_breakdown(spark, tables).count(),
        "admission_breakdown": batch.admission_breakdown(spark, tables).count(),
        "logistic_regression_results": 5,
        "model_data": batch.first_row_per_patient(spark, tables).count(),
    }
    assert counts == expected
    back = read_result_csv(spark, f"{out}/care_unit_breakdown", unit.schema)
    assert_same_rows(back.collect(), unit.collect())
