"""Risk model: closed form, an independent NumPy fit, profile limits and failures."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import numpy_fit
from wardwatch.operators import risk


@pytest.fixture(scope="module")
def sample(spark):
    rng = np.random.default_rng(11)
    n = 1500
    age = rng.integers(18, 95, n)
    emergency = rng.integers(0, 2, n)
    female = rng.integers(0, 2, n)
    los = np.round(rng.exponential(3.0, n), 3)
    eta = -5 + 0.04 * age + 0.9 * emergency - 0.3 * female + 0.05 * los
    death = (rng.random(n) < 1 / (1 + np.exp(-eta))).astype(int)
    rows = [(i, int(d), int(a), int(e), int(f), float(l)) for i, (d, a, e, f, l) in enumerate(zip(death, age, emergency, female, los))]
    # Incomplete rows are left out of the fit and scored as null.
    rows += [(n + 1, None, 50, 1, 0, 1.0), (n + 2, 1, None, 1, 0, 1.0), (n + 3, 0, 60, 0, None, 2.0)]
    df = spark.createDataFrame(rows, "subject_id bigint, death int, age int, emergency int, female int, los double")
    x = np.column_stack([np.ones(n), age, emergency, female, los]).astype(float)
    return df, x, death.astype(float)


def test_fit_matches_numpy(sample):
    df, x, y = sample
    fit = risk.fit_logistic(df)
    beta, loglik = numpy_fit(x, y)
    assert fit.n_used == len(y)
    assert fit.coefficients == pytest.approx(beta, rel=1e-7, abs=1e-9)
    assert fit.loglik == pytest.approx(loglik, rel=1e-10)
    p = 1 / (1 + np.exp(-x @ beta))
    cov = np.linalg.inv((x * (p * (1 - p))[:, None]).T @ x)
    assert fit.std_errors == pytest.approx(np.sqrt(np.diag(cov)), rel=1e-6)


def test_two_by_two_closed_form(spark):
    # 30/100 deaths when exposed, 10/100 when not: the slope is the log odds ratio.
    rows = [(1, 1)] * 30 + [(0, 1)] * 70 + [(1, 0)] * 10 + [(0, 0)] * 90
    df = spark.createDataFrame(rows, "death int, e int")
    fit = risk.fit_logistic(df, predictors=["e"])
    assert fit.coefficients[1] == pytest.approx(math.log((30 / 70) / (10 / 90)), rel=1e-9)
    assert fit.std_errors[1] == pytest.approx(math.sqrt(1 / 30 + 1 / 70 + 1 / 10 + 1 / 90), rel=1e-7)


def test_profile_limits_raise_deviance_by_chi_square(sample):
    df, x, y = sample
    fit = risk.fit_logistic(df)
    limits = risk.profile_limits(df, fit)
    for j, term in enumerate(fit.terms):
        lo, hi = limits[term]
        assert lo < fit.coefficients[j] < hi
        for b in (lo, hi):
            _, loglik = numpy_fit(x, y, fixed=(j, b), start=fit.coefficients)
            assert 2 * (fit.loglik - loglik) == pytest.approx(risk.CHISQ1_95, rel=1e-5)
        wald = 1.959964 * fit.std_errors[j]
        assert hi - lo == pytest.approx(2 * wald, rel=0.2)


def test_scores_sum_to_observed(spark, sample):
    df, _, y = sample
    fit = risk.fit_logistic(df)
    scored = risk.score(df, fit)
    assert scored.where(F.col("predicted_prob").isNull()).count() == 3
    oe = risk.observed_expected(scored).first()
    assert oe.observed == int(y.sum()) and oe.oe_ratio == 1.0
    by_group = risk.observed_expected(scored.withColumn("g", F.col("emergency")), ["g"]).collect()
    assert sum(r.observed for r in by_group) == oe.observed


def test_c_statistic_matches_pairs(spark):
    rows = [(1, 0.9), (1, 0.4), (0, 0.4), (0, 0.1), (1, 0.8), (0, 0.85)]
    df = spark.createDataFrame(rows, "death int, predicted_prob double")
    got = risk.c_statistic(df).first().c_statistic
    pos = [p for d, p in rows if d == 1]
    neg = [p for d, p in rows if d == 0]
    pairs = [(1.0 if a > b else 0.5 if a == b else 0.0) for a in pos for b in neg]
    assert got == pytest.approx(sum(pairs) / len(pairs))


def test_c_statistic_per_group_keeps_a_null_group(spark):
    rng = np.random.default_rng(5)
    probs = np.round(rng.uniform(size=600), 2)
    deaths = rng.integers(0, 2, 600)
    groups = ["a"] * 400 + [None] * 150 + ["b"] * 49 + ["c"]
    rows = [(g, int(d), float(p)) for g, d, p in zip(groups, deaths, probs)] + [(None, None, 0.5), ("a", 1, None)]
    df = spark.createDataFrame(rows, "unit string, death int, predicted_prob double")
    got = {r.unit: r.c_statistic for r in risk.c_statistic(df, ["unit"]).collect()}
    assert set(got) == {"a", "b", "c", None}
    assert got["c"] is None
    for g in ("a", "b", None):
        pos = [p for k, d, p in rows if k == g and d == 1 and p is not None]
        neg = [p for k, d, p in rows if k == g and d == 0 and p is not None]
        pairs = [(1.0 if a > b else 0.5 if a == b else 0.0) for a in pos for b in neg]
        assert got[g] == pytest.approx(sum(pairs) / len(pairs), abs=1e-12)


def test_failures_are_clear(spark):
    single = spark.createDataFrame([(0, 1.0), (0, 2.0), (0, 3.0)], "death int, x double")
    with pytest.raises(risk.ModelFitError, match="single class"):
        risk.fit_logistic(single, predictors=["x"])
    separated = spark.createDataFrame([(0, float(i)) for i in range(10)] + [(1, float(i)) for i in range(10, 20)], "death int, x double")
    with pytest.raises(risk.ModelFitError):
        risk.fit_logistic(separated, predictors=["x"])
    collinear = spark.createDataFrame([(i % 2, float(i), 2.0 * i) for i in range(40)], "death int, a double, b double")
    with pytest.raises(risk.ModelFitError, match="collinear"):
        risk.fit_logistic(collinear, predictors=["a", "b"])


def test_features_rules(spark):
    rows = [
        (1, True, 70, "URGENT", "F", 1.0), (2, False, 40, "urgent", "f", 2.0), (3, None, None, None, None, None),
        (4, False, 150, "EW EMER", "M", 0.5), (5, True, 60, "DIRECT EMER.", "U", 3.0),
    ]
    df = spark.createDataFrame(rows, "subject_id bigint, in_hospital_death boolean, anchor_age int, admission_type string, gender string, los double")
    got = {r.subject_id: (r.death, r.age, r.emergency, r.female, r.los) for r in risk.risk_features(df).collect()}
    assert got == {
        1: (1, 70, 1, 1, 1.0), 2: (0, 40, 0, 0, 2.0), 3: (None, None, 0, None, None),
        4: (0, 150, 0, 0, 0.5), 5: (1, 60, 1, 0, 3.0),
    }


def test_a_level_without_deaths_has_no_estimate(spark):
    rows = [(i % 3 == 0 and i % 2 == 0, 40.0 + i % 37, float(i % 2), float(i % 5 == 0), 1.0 + i % 7) for i in range(400)]
    data = [(int(death), *rest) for death, *rest in rows]
    features = spark.createDataFrame(data, ["death", *risk.PREDICTORS])
    with pytest.raises(risk.ModelFitError):
        risk.fit_logistic(features)


def test_unsolved_confidence_limits_raise(spark):
    random = np.random.default_rng(3)
    data = [(int(random.random() < 0.3), *map(float, random.normal(size=4))) for _ in range(300)]
    features = spark.createDataFrame(data, ["death", *risk.PREDICTORS])
    with pytest.raises(risk.ModelFitError, match="not solved"):
        risk.profile_limits(features, risk.fit_logistic(features), max_iter=1)
