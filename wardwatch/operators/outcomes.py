"""Outcome tables: mortality, length of stay and breakdowns by group.

Deaths are not skipped when missing: a group with any unknown outcome has an
unknown death count.  Length-of-stay statistics skip missing values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardwatch.functions.expressions import rnd, strict_sum_if
from wardwatch.operators.ordering import exact_quantiles


def _death():
    return F.col("in_hospital_death")


def breakdown(rows: DataFrame, key: str, count_name: str, with_mean_los: bool = False) -> DataFrame:
    """Rows, deaths and mortality per value of ``key`` (null being one group).

    One hash aggregation; partial counts are combined before the shuffle, so
    a dominant group costs no more than any other.
    """
    n = F.count(F.lit(1))
    deaths = strict_sum_if(_death(), _death())
    aggs = [n.alias(count_name), deaths.alias("n_deaths")]
    if with_mean_los:
        aggs.append(rnd(F.avg("los"), 2).alias("mean_los"))
    out = rows.groupBy(key).agg(*aggs)
    out = out.withColumn("mortality_pct", rnd(F.lit(100.0) * F.col("n_deaths") / F.col(count_name), 1))
    cols = [key, count_name, "n_deaths", "mortality_pct"] + (["mean_los"] if with_mean_los else [])
    return out.select(*cols)


def care_unit_breakdown(cohort: DataFrame) -> DataFrame:
    """Stays, deaths, mortality and mean stay per first care unit, busiest first."""
    return breakdown(cohort, "first_careunit", "n_stays", with_mean_los=True).orderBy(
        F.desc("n_stays"), F.asc_nulls_last("first_careunit")
    )


def age_breakdown(patient_rows: DataFrame) -> DataFrame:
    """Patients, deaths and mortality per age band, sorted by the band label."""
    return breakdown(patient_rows, "age_band", "n_patients").orderBy(F.asc_nulls_last("age_band"))


def admission_breakdown(patient_rows: DataFrame) -> DataFrame:
    """Patients, deaths and mortality per admission type, largest first."""
    return breakdown(patient_rows, "admission_type", "n_patients").orderBy(
        F.desc("n_patients"), F.asc_nulls_last("admission_type")
    )


def mortality_rate(patient_rows: DataFrame) -> DataFrame:
    """Overall mortality over one row per patient."""
    out = patient_rows.agg(
        F.count(F.lit(1)).alias("total_patients"),
        strict_sum_if(_death(), _death()).alias("deaths"),
        strict_sum_if(~_death(), _death()).alias("survival"),
    )
    return out.withColumn("mortality_pct", rnd(F.try_divide(F.lit(100.0) * F.col("deaths"), F.col("total_patients")), 1))


def los_summary(cohort: DataFrame, approx_accuracy: int | None = None) -> DataFrame:
    """Mean, median, minimum and maximum ICU stay over all stays, 2 dp.

    The median is exact by default, found with distributed running counts.
    With ``approx_accuracy`` it comes from ``percentile_approx`` instead,
    whose rank error is at most n / accuracy.
    """
    base = cohort.agg(
        rnd(F.avg("los"), 2).alias("mean_icu_los"),
        rnd(F.min("los"), 2).alias("min_icu_los"),
        rnd(F.max("los"), 2).alias("max_icu_los"),
        *([rnd(F.percentile_approx("los", 0.5, approx_accuracy), 2).alias("median_icu_los")] if approx_accuracy else []),
    )
    if approx_accuracy is None:
        med = exact_quantiles(
            cohort.select(F.lit(1).alias("__g"), "los"), ["__g"], "los", [0.5], ["median"]
        ).select(rnd("median", 2).alias("median_icu_los"))
        base = _attach_one_row(base, med)
    return base.select("mean_icu_los", "median_icu_los", "min_icu_los", "max_icu_los")


def _attach_one_row(left: DataFrame, right: DataFrame) -> DataFrame:
    """Attach the columns of a result of at most one row to a one-row result."""
    return left.withColumn("__k", F.lit(1)).join(right.withColumn("__k", F.lit(1)), ["__k"], "left").drop("__k")


def case_outcomes(final_cohort: DataFrame) -> DataFrame:
    """Outcome, rounded stay lengths, unit and admission type of each case row."""
    return final_cohort.select(
        "subject_id",
        "hadm_id",
        "stay_id",
        "in_hospital_death",
        rnd("los", 2).alias("los"),
        rnd("hospital_los", 2).alias("hospital_los"),
        "first_careunit",
        "admission_type",
    )
