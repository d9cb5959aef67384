"""What happens after the first look at a record: returns to intensive care,
deaths after discharge, answers to queries, and how corrected data change the audit.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from wardwatch.functions.expressions import days_between, hours_between, rnd
from wardwatch.operators import cohorts, quality
from wardwatch.operators.versions import one_row_per_key

RETURN_HOURS = 48
HORIZON_DAYS = (30, 90, 365)

# Hours of the clock between which a discharge counts as one at night.
NIGHT_FROM, NIGHT_UNTIL = 22, 7

# Characters that slip into codes by hand: spaces, tabs, line breaks and dots are dropped, letters become capitals.
_SMALL = "abcdefghijklmnopqrstuvwxyz"
_DROPPED = " \t\n\r."


def _episodes(icustays: DataFrame, return_hours: float) -> DataFrame:
    """Episodes as ``icu_episodes`` describes them, with the unit of the stay that ended last."""
    timed = icustays.where(F.col("hadm_id").isNotNull() & (F.col("outtime") >= F.col("intime")))
    admission = Window.partitionBy("subject_id", "hadm_id")
    in_order = admission.orderBy("intime", "outtime", "stay_id")
    ended = F.max("outtime").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opened = timed.select(
        "subject_id", "hadm_id", "stay_id", "intime", "outtime", "last_careunit", ended.alias("ended")
    ).withColumn("opens", F.when(F.col("ended") >= F.col("intime"), 0).otherwise(1))
    numbered = opened.withColumn("episode_no", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    episodes = numbered.groupBy("subject_id", "hadm_id", "episode_no").agg(
        F.min("intime").alias("start_time"), F.max("outtime").alias("end_time"), F.count_distinct("stay_id").alias("n_stays"),
        F.max(F.struct("outtime", "stay_id", "last_careunit"))["last_careunit"].alias("care_unit"),
    )
    gap = hours_between("start_time", F.lag("end_time").over(admission.orderBy("episode_no")))
    return episodes.withColumn("hours_since_previous", gap).withColumn(
        "readmission", F.coalesce(F.col("hours_since_previous") <= F.lit(return_hours), F.lit(False))
    )


def icu_episodes(icustays: DataFrame, return_hours: float = RETURN_HOURS) -> DataFrame:
    """Continuous times in intensive care within each admission, with returns marked.

    Stays of one admission that overlap or touch, directly or through others, are
    one episode: a stay opens a new one only if it starts after every earlier stay
    has ended.  Stays without an admission, without an end or with an end before
    their start can't be placed and are left out; a stay delivered several times
    counts once.  One shuffle, on the admission, serves every step.
    """
    return _episodes(icustays, return_hours).drop("care_unit")


def unit_discharge_quality(icustays: DataFrame, admissions: DataFrame, return_hours: float = RETURN_HOURS) -> DataFrame:
    """Discharges from intensive care per unit, those at night and those followed by a return.

    A patient who died by the end of an episode wasn't discharged.  A return counts
    against the unit that let the patient go.
    """
    own = ["subject_id", "hadm_id"]
    following = F.lead("readmission", 1, False).over(Window.partitionBy(*own).orderBy("episode_no"))
    deaths = admissions.where(F.col("deathtime").isNotNull()).groupBy(*own).agg(F.min("deathtime").alias("died"))
    left = _episodes(icustays, return_hours).withColumn("returned", following).join(deaths, own, "left")
    hour = F.hour("end_time")
    counts = left.where("died is null or died > end_time").groupBy("care_unit").agg(
        F.count(F.lit(1)).alias("n_discharges"),
        F.count_if((hour >= NIGHT_FROM) | (hour < NIGHT_UNTIL)).alias("n_night"),
        F.count_if("returned").alias("n_returns"),
    )
    shares = [
        rnd(F.lit(100.0) * F.col(part) / F.col("n_discharges"), 1).alias(name)
        for part, name in (("n_night", "night_pct"), ("n_returns", "return_pct"))
    ]
    return counts.select("*", *shares)


def query_resolution(deliveries: DataFrame, field: str = "discharge_location", key: str = "hadm_id") -> DataFrame:
    """Whether the query about a missing ``field`` was answered by a later delivery.

    One row per record that ever came without a value.  A value that a later
    delivery withdraws doesn't answer the query, so the answer is the delivery
    right after the last one without a value.
    """
    in_order = Window.partitionBy(key).orderBy("delivery_seq")
    missing = F.col(field).isNull()
    followed = deliveries.select(
        key, "delivery_seq", "loaded_at", field,
        F.lead("delivery_seq").over(in_order).alias("next_seq"), F.lead("loaded_at").over(in_order).alias("next_loaded"),
    )
    found = followed.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_deliveries"),
        F.min(F.when(missing, F.struct("delivery_seq", "loaded_at"))).alias("raised"),
        F.max(F.when(missing, F.struct("delivery_seq", "next_seq", "next_loaded"))).alias("last_missing"),
        F.max(F.struct("delivery_seq", field)).alias("last"),
    )
    answered = F.col("last_missing.next_seq").isNotNull()
    return found.where(F.col("raised").isNotNull()).select(
        key, "n_deliveries", F.col("raised.delivery_seq").alias("raised_seq"),
        F.when(answered, F.lit("resolved")).otherwise(F.lit("open")).alias("status"),
        F.col("last_missing.next_seq").alias("resolved_seq"),
        F.col(f"last.{field}").alias(field),
        days_between("last_missing.next_loaded", "raised.loaded_at").alias("days_to_resolve"),
    )


def mortality_after_discharge(patient_rows: DataFrame, patients: DataFrame, horizons: Sequence[int] = HORIZON_DAYS) -> DataFrame:
    """Deaths within each horizon after patients left hospital alive, per age band.

    All horizons are counted in one aggregation.  A patient without a date of
    death is alive; one who died before leaving has contradictory dates and is
    left out.
    """
    left_alive = patient_rows.where(~F.col("in_hospital_death") & F.col("dischtime").isNotNull())
    died = left_alive.select("subject_id", "dischtime", "age_band").join(patients.select("subject_id", "dod"), "subject_id", "left")
    days = died.select("age_band", F.date_diff("dod", F.col("dischtime").cast("date")).alias("days"))
    counts = days.where("days is null or days >= 0").groupBy("age_band").agg(
        F.count(F.lit(1)).alias("n_patients"),
        F.array(*[F.struct(F.lit(h).alias("horizon_days"), F.count_if(F.col("days") <= h).alias("n_deaths")) for h in horizons]).alias("deaths"),
    )
    return counts.select("age_band", "n_patients", F.inline("deaths")).select(
        "age_band", "horizon_days", "n_patients", "n_deaths",
        rnd(F.lit(100.0) * F.col("n_deaths") / F.col("n_patients"), 1).alias("mortality_pct"),
    )


def case_incidence(
    admissions: DataFrame, patients: DataFrame, cases: DataFrame, excluded_subjects: DataFrame, min_age: int = 18
) -> DataFrame:
    """Cases per 1,000 admissions and their survival, in total and per admission type.

    Rows of one admission are first reduced to one per type, with the admission's
    case and death status shared between them.  Totals and types then come from
    one aggregation with grouping sets, in which the first row of each admission
    stands for it in the total.
    """
    adults = patients.where(F.col("anchor_age") >= F.lit(min_age)).select("subject_id")
    population = admissions.select("subject_id", "hadm_id", "admission_type", "hospital_expire_flag")
    population = population.join(adults, "subject_id", "left_semi").join(excluded_subjects, "subject_id", "left_anti")
    marks = cases.select("subject_id", "hadm_id", F.lit(True).alias("is_case")).distinct()
    per_type = population.join(marks, ["subject_id", "hadm_id"], "left").groupBy("hadm_id", "admission_type").agg(
        F.coalesce(F.bool_or("is_case"), F.lit(False)).alias("is_case"),
        F.coalesce(F.bool_or(cohorts.in_hospital_death()), F.lit(False)).alias("died"),
    )
    admission = Window.partitionBy("hadm_id")
    shared = per_type.select(
        "admission_type",
        F.max("is_case").over(admission).alias("is_case"),
        F.max("died").over(admission).alias("died"),
        (F.row_number().over(admission.orderBy("admission_type")) == 1).alias("first"),
        F.lit(True).alias("counts"),
    )
    # A row that counts nowhere keeps the total when there are no admissions.
    none = population.sparkSession.createDataFrame([(None, False, False, False, False)], shared.schema)
    shared = shared.union(none)
    types = F.grouping("admission_type") == 0
    counted = F.col("first")
    case, death = F.col("is_case"), F.col("is_case") & F.col("died")
    sums = shared.groupingSets([["admission_type"], []], "admission_type").agg(
        F.when(types, F.lit("type")).otherwise(F.lit("total")).alias("scope"),
        F.when(types, F.count_if("counts")).otherwise(F.count_if(counted)).alias("n_admissions"),
        F.when(types, F.count_if(case)).otherwise(F.count_if(case & counted)).alias("n_cases"),
        F.when(types, F.count_if(death)).otherwise(F.count_if(death & counted)).alias("n_case_deaths"),
    )
    return sums.where("scope = 'total' or n_admissions > 0").select(
        "scope", "admission_type", "n_admissions", "n_cases", "n_case_deaths",
        F.try_divide(F.lit(1000.0) * F.col("n_cases"), F.col("n_admissions")).alias("cases_per_1000"),
        rnd(F.try_divide(F.lit(100.0) * (F.col("n_cases") - F.col("n_case_deaths")), F.col("n_cases")), 1).alias("survival_pct"),
    )


def missed_case_codes(diagnoses: DataFrame, codes: Mapping[int, Sequence[str]] = cohorts.CASE_CODES) -> DataFrame:
    """Diagnosis rows that are case codes once their spelling is repaired or their version corrected.

    ``missed_patient`` marks patients without any exact case code: only their
    cases are lost altogether.
    """
    version_of = F.create_map(*[F.lit(x) for version, values in codes.items() for code in values for x in (code, version)])
    repaired = F.translate("icd_code", _SMALL + _DROPPED, _SMALL.upper())
    found = (
        diagnoses.where(~F.coalesce(cohorts.code_match(codes), F.lit(False)))
        .withColumn("repaired_code", repaired)
        .where(F.col("repaired_code").isin(*[code for values in codes.values() for code in values]))
    )
    exact = cohorts.case_diagnoses(diagnoses, codes).select("subject_id", F.lit(False).alias("missed")).distinct()
    return found.join(exact, "subject_id", "left").select(
        "subject_id", "hadm_id", "seq_num", "icd_code", "icd_version", "repaired_code",
        (F.col("icd_code") != F.col("repaired_code")).alias("misspelt"),
        (~F.col("icd_version").eqNullSafe(version_of[F.col("repaired_code")])).alias("wrong_version"),
        F.coalesce("missed", F.lit(True)).alias("missed_patient"),
    )


def case_associated_diagnoses(diagnoses: DataFrame, codes: Mapping[int, Sequence[str]] = cohorts.CASE_CODES) -> DataFrame:
    """How much more often each diagnosis accompanies a case than another admission.

    A code is judged among the admissions that hold any row of its coding version,
    as the others could not carry it.  ``odds_ratio`` is null where it would
    divide by nothing.  Repeated rows count once.
    """
    coded = diagnoses.where(F.col("hadm_id").isNotNull() & F.col("icd_version").isNotNull())
    cases = cohorts.case_diagnoses(diagnoses, codes).select("hadm_id", F.lit(True).alias("is_case")).distinct()
    sizes = [F.count(F.lit(1)).alias("n_admissions"), F.count("is_case").alias("n_cases")]
    carried = coded.where(F.col("icd_code").isNotNull() & ~F.coalesce(cohorts.code_match(codes), F.lit(False)))
    per_code = carried.select("hadm_id", "icd_version", "icd_code").distinct().join(cases, "hadm_id", "left")
    per_version = coded.select("hadm_id", "icd_version").distinct().join(cases, "hadm_id", "left")
    totals = per_version.groupBy("icd_version").agg(*sizes).toDF("icd_version", "all_admissions", "all_cases")
    with_code, others_with = F.col("n_cases"), F.col("n_admissions") - F.col("n_cases")
    without_code = F.col("all_cases") - with_code
    others_without = F.col("all_admissions") - F.col("all_cases") - others_with
    odds = F.try_divide(with_code.cast("double") * others_without, others_with.cast("double") * without_code)
    return per_code.groupBy("icd_version", "icd_code").agg(*sizes).join(totals, "icd_version").select(
        "icd_version", "icd_code", "n_admissions", "n_cases", odds.alias("odds_ratio")
    )


def first_and_current(deliveries: DataFrame, columns: Sequence[str], key: str = "hadm_id") -> tuple[DataFrame, DataFrame]:
    """Each record as first delivered, and as delivered last."""
    order = F.col("delivery_seq")
    rows = deliveries.select("delivery_seq", *columns)
    return tuple(one_row_per_key(rows, key, [by]).select(*columns) for by in (order, -order))


def audit_counts(admissions: DataFrame, icustays: DataFrame, patients: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Six headline counts of the audit as rows of metric and value."""
    entries = quality.log_entries(icustays, admissions)
    log = entries.agg(
        F.count_if(F.col("severity") == "High").alias("high_entries"),
        F.count_if(F.col("severity") == "Medium").alias("medium_entries"),
    )
    excluded = quality.high_severity_subjects(icustays, admissions)
    cases = cohorts.case_cohort(cohorts.case_diagnoses(diagnoses), patients, admissions, icustays)
    rows = cohorts.first_row_per_patient(cohorts.icu_cohort(icustays, admissions, patients))
    outcomes = rows.agg(
        F.count_if("in_hospital_death").alias("icu_deaths"), F.count_if(~F.col("in_hospital_death")).alias("icu_survivors")
    )
    found = [
        log,
        excluded.agg(F.count(F.lit(1)).alias("high_severity_patients")),
        cohorts.apply_exclusions(cases, excluded).agg(F.count(F.lit(1)).alias("case_cohort_rows")),
        outcomes,
    ]
    long = [
        counts.select(F.inline(F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).alias("value")) for c in counts.columns])))
        for counts in found
    ]
    return long[0].union(long[1]).union(long[2]).union(long[3])


def audit_revision(first: DataFrame, current: DataFrame) -> DataFrame:
    """Audit counts of two versions of the data side by side, with their change."""
    both = first.withColumn("is_current", F.lit(False)).union(current.withColumn("is_current", F.lit(True)))
    values = [F.sum(F.when(when, F.col("value"))).cast(T.LongType()) for when in (~F.col("is_current"), F.col("is_current"))]
    return both.groupBy("metric").agg(values[0].alias("first_value"), values[1].alias("current_value")).withColumn(
        "change", F.col("current_value") - F.col("first_value")
    )
