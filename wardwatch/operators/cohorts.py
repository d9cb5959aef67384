"""Cohort operators: the ICU cohort, the cardiac-arrest case cohort and its exclusions.

Rows multiply on purpose: a case with two matching codes or two ICU stays
gives several rows, and nothing is de-duplicated unless a step says so.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardwatch.functions.expressions import age_band, days_between, join_left

# Exact cardiac-arrest codes per ICD version used to select cases.
CASE_CODES = {10: ("I46", "I460", "I461", "I462", "I469"), 9: ("4275",)}

# Code prefixes per ICD version for exploring the coding before the exact rule.
CASE_PREFIXES = {10: "I46", 9: "4275"}

ICU_ADMISSION_COLUMNS = (
    "admittime",
    "dischtime",
    "admission_type",
    "discharge_location",
    "hospital_expire_flag",
    "race",
    "insurance",
)

CASE_ADMISSION_COLUMNS = (
    "admittime",
    "dischtime",
    "deathtime",
    "admission_type",
    "admission_location",
    "discharge_location",
    "hospital_expire_flag",
    "race",
    "marital_status",
    "insurance",
)

CASE_STAY_COLUMNS = ("stay_id", "first_careunit", "intime", "outtime", "los")

ICU_COHORT_COLUMNS = (
    "subject_id", "hadm_id", "stay_id", "first_careunit", "last_careunit", "intime", "outtime", "los",
    *ICU_ADMISSION_COLUMNS, "gender", "anchor_age", "hospital_los", "in_hospital_death", "age_band",
)

CASE_COHORT_COLUMNS = (
    "subject_id", "hadm_id", "icd_code", "icd_version", "gender", "anchor_age",
    *CASE_ADMISSION_COLUMNS, *CASE_STAY_COLUMNS, "hospital_los", "in_hospital_death",
)


def in_hospital_death(flag: Column | str = "hospital_expire_flag") -> Column:
    """True when the expire flag is 1, false for other values, null when the flag is null."""
    c = F.col(flag) if isinstance(flag, str) else flag
    return c == F.lit(1)


def patient_age_bands(patients: DataFrame) -> DataFrame:
    """Every patient with its audit age band."""
    return patients.select("subject_id", "anchor_age", age_band("anchor_age").alias("age_band"))


def icu_cohort(icustays: DataFrame, admissions: DataFrame, patients: DataFrame) -> DataFrame:
    """Every ICU stay with its admission and patient details; no exclusions.

    Stays are left-joined to admissions on (subject_id, hadm_id) and then to
    patients on subject_id.  Repeated stays or admissions multiply rows.
    """
    adm = admissions.select("subject_id", "hadm_id", *ICU_ADMISSION_COLUMNS)
    pat = patients.select("subject_id", "gender", "anchor_age")
    joined = icustays.join(adm, ["subject_id", "hadm_id"], "left").join(pat, ["subject_id"], "left")
    return joined.select(
        "subject_id", "hadm_id", "stay_id", "first_careunit", "last_careunit", "intime", "outtime", "los",
        *ICU_ADMISSION_COLUMNS, "gender", "anchor_age",
        days_between("dischtime", "admittime").alias("hospital_los"),
        in_hospital_death().alias("in_hospital_death"),
        age_band("anchor_age").alias("age_band"),
    )


def first_row_per_patient(cohort: DataFrame, key: str = "subject_id", order_by: Sequence[str] = ("stay_id", "dischtime")) -> DataFrame:
    """Keep one row per ``key``: the smallest by ``order_by``, nulls last.

    Runs as a hash aggregate of the minimum row struct, so Spark combines
    rows map-side before the shuffle and a patient with very many rows never
    needs a sort of its whole group.  Rows that tie on the order columns are
    broken by the remaining columns, so the choice is deterministic.
    """
    fields = []
    for i, name in enumerate(order_by):
        fields.append(F.col(name).isNull().alias(f"__null_{i}"))
        fields.append(F.col(name).alias(f"__ord_{i}"))
    rest = [c for c in cohort.columns if c != key]
    packed = F.struct(*fields, *[F.col(c) for c in rest])
    kept = cohort.groupBy(key).agg(F.min(packed).alias("__row"))
    return kept.select(key, *[F.col(f"__row.{c}").alias(c) for c in rest]).select(*cohort.columns)


def cohort_size(cohort: DataFrame, key: str = "subject_id", approx_rsd: float | None = None) -> DataFrame:
    """Distinct patients and rows of a cohort, in one aggregation.

    With ``approx_rsd`` the patient count is a HyperLogLog++ estimate with that
    relative standard deviation, which needs constant memory per task.
    """
    n_patients = (
        F.approx_count_distinct(key, rsd=approx_rsd) if approx_rsd is not None else F.count_distinct(key)
    )
    return cohort.agg(n_patients.cast("bigint").alias("n_patients"), F.count(F.lit(1)).alias("n_stays"))


def code_match(codes: Mapping[int, Sequence[str]] = CASE_CODES, code: str = "icd_code", version: str = "icd_version") -> Column:
    """Exact per-version code test on the stored text; null never passes a filter.

    Kept as a plain OR of equalities so that the Parquet scan receives it as a
    pushed filter and can skip row groups by their dictionaries and statistics.
    """
    cond = None
    for v, values in codes.items():
        term = (F.col(version) == F.lit(v)) & F.col(code).isin(*values)
        cond = term if cond is None else cond | term
    return cond


def case_diagnoses(diagnoses: DataFrame, codes: Mapping[int, Sequence[str]] = CASE_CODES) -> DataFrame:
    """Diagnosis rows carrying an exact case code of the matching version."""
    return diagnoses.where(code_match(codes)).select("subject_id", "hadm_id", "icd_code", "icd_version")


def code_prefix_search(diagnoses: DataFrame, prefixes: Mapping[int, str] = CASE_PREFIXES) -> DataFrame:
    """Diagnosis rows whose stored code starts with the version's prefix."""
    cond = None
    for v, prefix in prefixes.items():
        term = (F.col("icd_version") == F.lit(v)) & F.col("icd_code").startswith(prefix)
        cond = term if cond is None else cond | term
    return diagnoses.where(cond)


def case_counts(cases: DataFrame) -> DataFrame:
    """Case diagnosis rows and distinct case patients."""
    return cases.agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("subject_id").alias("n_patients"))


def case_cohort(cases: DataFrame, patients: DataFrame, admissions: DataFrame, icustays: DataFrame) -> DataFrame:
    """Enrich case rows with patient, admission and ICU stay details.

    Left joins: patients on subject_id, then every admission and every stay
    on (subject_id, hadm_id), a null hadm_id matching a null hadm_id.  The large
    tables are first reduced to the case patients, since a left join can't
    broadcast its small left side.
    """
    subjects = cases.select("subject_id").distinct()
    pat = with_subjects(patients.select("subject_id", "gender", "anchor_age"), subjects)
    adm = with_subjects(admissions.select("subject_id", "hadm_id", *CASE_ADMISSION_COLUMNS), subjects)
    stays = with_subjects(icustays.select("subject_id", "hadm_id", *CASE_STAY_COLUMNS), subjects)
    joined = cases.join(pat, ["subject_id"], "left")
    joined = join_left(joined, adm, ["subject_id", "hadm_id"], null_safe=True)
    joined = join_left(joined, stays, ["subject_id", "hadm_id"], null_safe=True)
    return joined.select(
        "subject_id", "hadm_id", "icd_code", "icd_version", "gender", "anchor_age",
        *CASE_ADMISSION_COLUMNS, *CASE_STAY_COLUMNS,
        days_between("dischtime", "admittime").alias("hospital_los"),
        in_hospital_death().alias("in_hospital_death"),
    )


def under_age(cohort: DataFrame, min_age: int = 18) -> DataFrame:
    """Cohort rows below the minimum age; a null age is not counted."""
    return cohort.where(F.col("anchor_age") < F.lit(min_age))


def flagged_subjects(log: DataFrame, severity: str = "High") -> DataFrame:
    """Distinct patients with any log entry of the given severity."""
    return log.where(F.col("severity") == F.lit(severity)).select("subject_id").distinct()


def with_subjects(cohort: DataFrame, subjects: DataFrame) -> DataFrame:
    """Rows whose patient is in ``subjects`` (semi join)."""
    return cohort.join(subjects.select("subject_id"), ["subject_id"], "left_semi")


def apply_exclusions(cohort: DataFrame, excluded_subjects: DataFrame, min_age: int = 18) -> DataFrame:
    """Adults only (null age dropped, no upper limit) and no excluded patient (anti join)."""
    adults = cohort.where(F.col("anchor_age") >= F.lit(min_age))
    return adults.join(excluded_subjects.select("subject_id"), ["subject_id"], "left_anti")


def cohort_flow(patients: DataFrame, cases: DataFrame, cohort: DataFrame, excluded_subjects: DataFrame, min_age: int = 18) -> DataFrame:
    """The five flow-chart counts, each counted directly.

    The cohort is read once: one left join marks excluded patients and a
    single aggregation counts the under-age, excluded and final rows.
    """
    marks = excluded_subjects.select("subject_id").distinct().withColumn("__excluded", F.lit(True))
    flagged = cohort.join(marks, ["subject_id"], "left")
    excluded = F.coalesce(F.col("__excluded"), F.lit(False))
    cohort_counts = flagged.agg(
        F.count_if(F.col("anchor_age") < F.lit(min_age)).alias("excluded_under_18"),
        F.count_if(excluded).alias("excluded_high_severity"),
        F.count_if((F.col("anchor_age") >= F.lit(min_age)) & ~excluded).alias("final_cohort"),
    )
    steps = ["excluded_under_18", "excluded_high_severity", "final_cohort"]
    stacked = ", ".join(f"{i + 3}, '{s}', {s}" for i, s in enumerate(steps))
    tail = cohort_counts.selectExpr(f"stack({len(steps)}, {stacked}) as (step_no, step, n)")
    head = patients.agg(F.lit(1).alias("step_no"), F.lit("all_patients").alias("step"), F.count(F.lit(1)).alias("n"))
    cases_row = cases.agg(F.lit(2).alias("step_no"), F.lit("code_identified").alias("step"), F.count(F.lit(1)).alias("n"))
    return (
        head.unionByName(cases_row)
        .unionByName(tail)
        .select(F.col("step_no").cast("int"), "step", F.col("n").cast("bigint"))
        .orderBy("step_no")
    )


def patient_record_trace(cases: DataFrame, patients: DataFrame, admissions: DataFrame, icustays: DataFrame) -> DataFrame:
    """One timeline of admissions and ICU stays of every case patient, with demographics."""
    traced = cases.select("subject_id").distinct()
    adm = admissions.join(traced, ["subject_id"], "left_semi").select(
        "subject_id",
        F.lit("admission").alias("event"),
        "hadm_id",
        F.lit(None).cast("bigint").alias("stay_id"),
        F.col("admittime").alias("start_time"),
        F.col("dischtime").alias("end_time"),
    )
    stays = icustays.join(traced, ["subject_id"], "left_semi").select(
        "subject_id",
        F.lit("icu_stay").alias("event"),
        "hadm_id",
        "stay_id",
        F.col("intime").alias("start_time"),
        F.col("outtime").alias("end_time"),
    )
    pat = with_subjects(patients.select("subject_id", "gender", "anchor_age"), traced)
    return adm.unionByName(stays).join(pat, ["subject_id"], "left")
