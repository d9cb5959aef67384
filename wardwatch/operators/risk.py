"""Death-risk model: features, logistic fit, odds ratios, profile limits and scores.

The fit is Newton's method where each iteration is one Spark aggregation:
executors sum the log-likelihood, gradient and Hessian over the patient
rows and only these coefficient-sized sums reach the driver, which solves
a 5 x 5 system.  Profile-likelihood limits use the same aggregation for all
ten limits at once (Venzon and Moolgavkar, Applied Statistics 37, 1988).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardwatch.functions.expressions import rnd
from wardwatch.operators.ordering import running_total

# Admission types counted as emergency admissions, compared as exact text.
EMERGENCY_TYPES = ("EW EMER.", "DIRECT EMER.", "URGENT")

TERMS = ("(Intercept)", "age", "emergency", "female", "los")
PREDICTORS = TERMS[1:]

# Chi-square(1) 95% quantile: the deviance rise that bounds a profile limit.
CHISQ1_95 = 3.841459


class ModelFitError(ValueError):
    """The maximum-likelihood estimates do not exist or cannot be found."""


@dataclass
class LogisticFit:
    terms: tuple[str, ...]
    coefficients: np.ndarray
    std_errors: np.ndarray
    covariance: np.ndarray
    loglik: float
    n_used: int
    iterations: int

    @property
    def deviance(self) -> float:
        return -2.0 * self.loglik


def risk_features(patient_rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row of predictors per patient row: death, age, emergency, female, los."""
    death = F.col("in_hospital_death")
    return patient_rows.select(
        "subject_id",
        F.when(death, 1).when(~death, 0).cast("int").alias("death"),
        F.col("anchor_age").cast("int").alias("age"),
        F.coalesce(F.col("admission_type").isin(*EMERGENCY_TYPES), F.lit(False)).cast("int").alias("emergency"),
        (F.col("gender") == F.lit("F")).cast("int").alias("female"),
        F.col("los").cast("double").alias("los"),
        *keep,
    )


def complete_rows(features: DataFrame, outcome: str = "death", predictors: Sequence[str] = PREDICTORS) -> DataFrame:
    cond = F.col(outcome).isNotNull()
    for p in predictors:
        cond = cond & F.col(p).isNotNull()
    return features.where(cond)


def _cached(rows: DataFrame, source: DataFrame) -> DataFrame:
    """Persist the model rows unless their source is already held in memory or on disk."""
    if source.is_cached:
        return rows
    return rows.persist(StorageLevel.MEMORY_AND_DISK)


def _design(predictors: Sequence[str]) -> list[Column]:
    return [F.lit(1.0)] + [F.col(p).cast("double") for p in predictors]


def _sums(rows: DataFrame, betas: Sequence[np.ndarray], outcome: str, predictors: Sequence[str]) -> list[tuple[float, np.ndarray, np.ndarray, int]]:
    """Log-likelihood, gradient and Hessian at each coefficient vector, in one aggregation.

    Every row is paired with each candidate vector by exploding a small
    literal array (a fixed factor of at most ten), so the generated code is
    the same whatever the coefficient values, and partial aggregation keeps
    one buffer per candidate in each task.
    """
    x = _design(predictors)
    k = len(x)
    candidates = F.array(*[F.array(*[F.lit(float(b)) for b in beta]) for beta in betas])
    paired = rows.select(
        F.col(outcome).cast("double").alias("__y"),
        *[c.alias(f"__x{j}") for j, c in enumerate(x)],
        F.posexplode(candidates).alias("__c", "__b"),
    )
    eta = sum((F.col("__b")[j] * F.col(f"__x{j}") for j in range(1, k)), F.col("__b")[0] * F.col("__x0"))
    scored = paired.select("__c", "__y", *[f"__x{j}" for j in range(k)], eta.alias("__eta")).select(
        "__c", "__y", *[f"__x{j}" for j in range(k)], "__eta",
        (F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("__eta")))).alias("__p"),
        (F.greatest(F.col("__eta"), F.lit(0.0)) + F.log1p(F.exp(-F.abs(F.col("__eta"))))).alias("__softplus"),
    )
    resid = F.col("__y") - F.col("__p")
    weight = F.col("__p") * (F.lit(1.0) - F.col("__p"))
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(F.col("__y") * F.col("__eta") - F.col("__softplus")).alias("l")]
    for j in range(k):
        aggs.append(F.sum(resid * F.col(f"__x{j}")).alias(f"g{j}"))
        for m in range(j, k):
            aggs.append(F.sum(weight * F.col(f"__x{j}") * F.col(f"__x{m}")).alias(f"h{j}_{m}"))
    found = {r["__c"]: r for r in scored.groupBy("__c").agg(*aggs).collect()}
    out = []
    for c in range(len(betas)):
        row = found.get(c)
        if row is None:
            raise ModelFitError("no complete rows to fit")
        g = np.array([row[f"g{j}"] for j in range(k)])
        h = np.zeros((k, k))
        for j in range(k):
            for m in range(j, k):
                h[j, m] = h[m, j] = -row[f"h{j}_{m}"]
        out.append((row["l"], g, h, row["n"]))
    return out


def fit_logistic(
    features: DataFrame,
    outcome: str = "death",
    predictors: Sequence[str] = PREDICTORS,
    max_iter: int = 50,
    tol: float = 1e-10,
) -> LogisticFit:
    """Unpenalised maximum-likelihood logistic regression with intercept.

    Rows with any missing outcome or predictor are left out.  Raises
    ``ModelFitError`` for a single outcome class, singular information
    (collinear predictors) or estimates that diverge (separation).
    """
    rows = _cached(complete_rows(features, outcome, predictors).select(outcome, *predictors), features)
    try:
        counts = rows.agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(outcome)).alias("events")).first()
        n, events = counts["n"], counts["events"] or 0
        if n == 0:
            raise ModelFitError("no complete rows to fit")
        if events == 0 or events == n:
            raise ModelFitError("the outcome has a single class; the estimates do not exist")
        k = len(predictors) + 1
        beta = np.zeros(k)
        beta[0] = math.log(events / (n - events))
        loglik, g, h, _ = _sums(rows, [beta], outcome, predictors)[0]
        for it in range(1, max_iter + 1):
            try:
                step = np.linalg.solve(h, -g)
            except np.linalg.LinAlgError as exc:
                raise ModelFitError("singular information matrix; predictors are collinear") from exc
            t = 1.0
            while True:
                cand = beta + t * step
                new_l, new_g, new_h, _ = _sums(rows, [cand], outcome, predictors)[0]
                if new_l >= loglik - 1e-12 * abs(loglik) or t < 1e-6:
                    break
                t /= 2.0
            beta, g, h = cand, new_g, new_h
            change = abs(new_l - loglik)
            loglik = new_l
            # Under separation the likelihood settles while the coefficients still grow.
            settled = np.max(np.abs(t * step)) < 1e-7 * (1.0 + np.max(np.abs(beta)))
            if settled and change < tol * (abs(loglik) + 0.1):
                break
        else:
            raise ModelFitError("no convergence: the estimates diverge, as under separation")
        if -2.0 * loglik < 1e-6 or np.max(np.abs(beta)) > 1e6:
            raise ModelFitError("complete separation: the estimates do not exist")
        try:
            cov = np.linalg.inv(-h)
        except np.linalg.LinAlgError as exc:
            raise ModelFitError("singular information matrix; predictors are collinear") from exc
        if np.any(np.diag(cov) <= 0) or np.any(~np.isfinite(cov)):
            raise ModelFitError("information matrix is not positive definite")
        return LogisticFit(
            terms=("(Intercept)", *predictors),
            coefficients=beta,
            std_errors=np.sqrt(np.diag(cov)),
            covariance=cov,
            loglik=loglik,
            n_used=n,
            iterations=it,
        )
    finally:
        if rows is not features and rows.is_cached:
            rows.unpersist()


def profile_limits(
    features: DataFrame,
    fit: LogisticFit,
    outcome: str = "death",
    predictors: Sequence[str] = PREDICTORS,
    level_chisq: float = CHISQ1_95,
    max_iter: int = 60,
) -> dict[str, tuple[float | None, float | None]]:
    """Profile-likelihood limits of every coefficient (log-odds scale).

    Solves, for each term j and side, l(b) = l_max - q / 2 together with
    dl/db_k = 0 for every other k, by Newton's method from the Wald point.
    All unsolved limits advance together: one aggregation per iteration.
    A limit that runs off to infinity is ``None``; one that is still unsolved
    after ``max_iter`` passes raises ``ModelFitError``.
    """
    rows = _cached(complete_rows(features, outcome, predictors).select(outcome, *predictors), features)
    try:
        k = len(fit.coefficients)
        target = fit.loglik - level_chisq / 2.0
        cov = fit.covariance
        state: dict[tuple[int, int], np.ndarray] = {}
        for j in range(k):
            for side in (-1, 1):
                state[(j, side)] = fit.coefficients + side * math.sqrt(level_chisq) * cov[:, j] / math.sqrt(cov[j, j])
        done: dict[tuple[int, int], float | None] = {}
        for _ in range(max_iter):
            active = [key for key in state if key not in done]
            if not active:
                break
            results = _sums(rows, [state[key] for key in active], outcome, predictors)
            for key, (loglik, g, h, _) in zip(active, results):
                j, side = key
                beta = state[key]
                resid = np.concatenate([[loglik - target], np.delete(g, j)])
                jac = np.vstack([g, np.delete(h, j, axis=0)])
                try:
                    step = np.linalg.solve(jac, -resid)
                except np.linalg.LinAlgError:
                    done[key] = None
                    continue
                se = fit.std_errors[j]
                limit = 10.0 * se
                if abs(step[j]) > limit:
                    step = step * (limit / abs(step[j]))
                new = beta + step
                if side * (new[j] - fit.coefficients[j]) <= 0:
                    new[j] = fit.coefficients[j] + side * 0.5 * abs(beta[j] - fit.coefficients[j])
                state[key] = new
                if abs(new[j] - fit.coefficients[j]) > 1e3 * se:
                    done[key] = None
                elif np.max(np.abs(step)) < 1e-10 * (1.0 + np.max(np.abs(beta))) and abs(resid[0]) < 1e-8 + 1e-12 * abs(loglik):
                    done[key] = float(new[j])
        if len(done) < len(state):
            raise ModelFitError(f"confidence limits not solved after {max_iter} passes")
        out = {}
        for j, term in enumerate(fit.terms):
            out[term] = (done.get((j, -1)), done.get((j, 1)))
        return out
    finally:
        if rows is not features and rows.is_cached:
            rows.unpersist()


def coefficient_table(spark, fit: LogisticFit) -> DataFrame:
    """One row per term: coefficient, standard error, rows used and deviance."""
    rows = [
        (t, float(b), float(s), int(fit.n_used), float(fit.deviance))
        for t, b, s in zip(fit.terms, fit.coefficients, fit.std_errors)
    ]
    return spark.createDataFrame(
        rows, "term string, coefficient double, std_error double, n_used bigint, deviance double"
    )


def wald_p_value(z: float) -> float:
    """Two-sided normal p-value 2 (1 - Phi(|z|)), as erfc(|z| / sqrt 2)."""
    return math.erfc(abs(z) / math.sqrt(2.0))


def odds_ratio_table(spark, fit: LogisticFit) -> DataFrame:
    """Odds ratio, standard error, Wald z and two-sided p-value per term, 3 dp.

    Spark SQL has no normal distribution function, so the p-values of the
    five terms are taken with ``math.erfc`` on the coefficient-sized result.
    """
    rows = []
    for t, b, s in zip(fit.terms, fit.coefficients, fit.std_errors):
        z = float(b) / float(s)
        rows.append((t, float(b), float(s), z, wald_p_value(z)))
    df = spark.createDataFrame(rows, "term string, coefficient double, std_error double, z double, p double")
    return df.select(
        "term",
        rnd(F.exp("coefficient"), 3).alias("estimate"),
        rnd("std_error", 3).alias("std_error"),
        rnd("z", 3).alias("statistic"),
        rnd("p", 3).alias("p_value"),
    )


def confidence_table(spark, limits: dict[str, tuple[float | None, float | None]]) -> DataFrame:
    """95% limits of each odds ratio, 3 dp; a missing limit stays null."""
    rows = [(term, lo, hi) for term, (lo, hi) in limits.items()]
    df = spark.createDataFrame(rows, "term string, lower double, upper double")
    return df.select("term", rnd(F.exp("lower"), 3).alias("conf_low"), rnd(F.exp("upper"), 3).alias("conf_high"))


def rnd_col(name: str, digits: int) -> Column:
    return rnd(name, digits)


def linear_predictor(fit: LogisticFit, predictors: Sequence[str] = PREDICTORS) -> Column:
    eta = F.lit(float(fit.coefficients[0]))
    for b, p in zip(fit.coefficients[1:], predictors):
        eta = eta + F.lit(float(b)) * F.col(p).cast("double")
    return eta


def score(features: DataFrame, fit: LogisticFit, outcome: str = "death", predictors: Sequence[str] = PREDICTORS) -> DataFrame:
    """Add the fitted probability and a 3 dp copy; null where the row was not fitted."""
    fitted = F.col(outcome).isNotNull()
    for p in predictors:
        fitted = fitted & F.col(p).isNotNull()
    prob = F.when(fitted, F.lit(1.0) / (F.lit(1.0) + F.exp(-linear_predictor(fit, predictors))))
    return features.withColumn("predicted_prob", prob).withColumn("expected_death", rnd("predicted_prob", 3))


def observed_expected(scored: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Observed deaths, expected deaths and their ratio, overall or per group."""
    rows = scored.where(F.col("predicted_prob").isNotNull())
    aggs = [
        F.count(F.lit(1)).alias("n_patients"),
        F.sum("death").cast("bigint").alias("observed"),
        F.sum("predicted_prob").alias("__expected"),
    ]
    out = rows.groupBy(*group_cols).agg(*aggs) if group_cols else rows.agg(*aggs)
    out = out.select(
        *group_cols,
        "n_patients",
        "observed",
        rnd("__expected", 1).alias("expected"),
        rnd(F.try_divide(F.col("observed").cast("double"), F.col("__expected")), 2).alias("oe_ratio"),
    )
    return out


def c_statistic(scored: DataFrame, group_cols: Sequence[str] = (), outcome: str = "death", prob: str = "predicted_prob") -> DataFrame:
    """Concordance (area under the ROC curve) per group, ties counting one half.

    Rows are collapsed to (probability, deaths, survivors); running survivor
    counts over the probability order come from a distributed running total,
    so no group is sorted in a single task.
    """
    rows = scored.where(F.col(prob).isNotNull() & F.col(outcome).isNotNull())
    per_value = rows.groupBy(*group_cols, prob).agg(
        F.sum(F.col(outcome)).cast("bigint").alias("__d"),
        F.sum(F.lit(1) - F.col(outcome)).cast("bigint").alias("__s"),
    )
    cum = running_total(per_value, [prob], weight=F.col("__s"), group_cols=list(group_cols), out_col="__s_before")
    u = F.col("__d").cast("double") * (F.col("__s_before").cast("double") + F.lit(0.5) * F.col("__s").cast("double"))
    aggs = [F.sum(u).alias("__u"), F.sum("__d").alias("__dt"), F.sum("__s").alias("__st")]
    out = cum.groupBy(*group_cols).agg(*aggs) if group_cols else cum.agg(*aggs)
    return out.select(
        *group_cols,
        F.when((F.col("__dt") > 0) & (F.col("__st") > 0), F.col("__u") / (F.col("__dt") * F.col("__st"))).alias(
            "c_statistic"
        ),
    )
