"""Batch audit jobs over a folder of clinical tables.

Every job takes ``(spark, tables_dir)``, where ``tables_dir`` holds
``patients.parquet``, ``admissions.parquet``, ``icustays.parquet``,
``diagnoses.parquet`` and ``audit_notes.parquet``, and returns a lazy
DataFrame.  Jobs that write results live in ``wardwatch.plans.results``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.operators import cohorts, followup, outcomes, profiling, quality, reporting, risk, timelines, versions
from wardwatch.session import output_dir
from wardwatch.sources.staging import staged
from wardwatch.sources.tables import ADMISSIONS_SCHEMA, CLINICAL_TABLES, read_table, read_tables


def _icu(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ICU cohort of the tables in ``tables_dir``."""
    t = read_tables(spark, tables_dir, ("icustays", "admissions", "patients"))
    return cohorts.icu_cohort(t["icustays"], t["admissions"], t["patients"])


def _patient_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ICU cohort at one row per patient."""
    return cohorts.first_row_per_patient(_icu(spark, tables_dir))


def _case_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enriched case cohort before exclusions."""
    t = read_tables(spark, tables_dir)
    cases = cohorts.case_diagnoses(t["diagnoses"])
    return cohorts.case_cohort(cases, t["patients"], t["admissions"], t["icustays"])


def _high_subjects(spark: SparkSession, tables_dir: str, gap_rule: str = "as_coded") -> DataFrame:
    """High-severity subjects under the given gap rule."""
    t = read_tables(spark, tables_dir, ("icustays", "admissions"))
    return quality.high_severity_subjects(t["icustays"], t["admissions"], gap_rule)


def _pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ICU stays paired with the admissions they overhang."""
    t = read_tables(spark, tables_dir, ("icustays", "admissions"))
    return quality.stay_window_pairs(t["icustays"], t["admissions"])


# --- cohorts ------------------------------------------------------------------------------


def icu_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ICU stay with admission and patient details; no exclusions."""
    return _icu(spark, tables_dir)


def age_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every patient with the audit's age band; implausible ages fall in the end bands."""
    return cohorts.patient_age_bands(read_table(spark, tables_dir, "patients"))


def icu_cohort_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct patients and total rows of the ICU cohort."""
    return cohorts.cohort_size(_icu(spark, tables_dir))


def icu_cohort_size_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ICU cohort rows, exact, and a HyperLogLog estimate of its distinct patients."""
    return cohorts.cohort_size(_icu(spark, tables_dir), approx_rsd=0.005)


def first_row_per_patient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ICU cohort reduced to one row per patient (smallest stay_id, then earliest discharge)."""
    return _patient_rows(spark, tables_dir)


def icu_cohort_with_exclusions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ICU cohort restricted to adults without a High-severity discrepancy."""
    return cohorts.apply_exclusions(_icu(spark, tables_dir), _high_subjects(spark, tables_dir))


def case_diagnoses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Diagnosis rows carrying an exact cardiac-arrest code of the matching ICD version."""
    return cohorts.case_diagnoses(read_table(spark, tables_dir, "diagnoses"))


def case_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case diagnosis rows (repeats counted) and distinct case patients."""
    return cohorts.case_counts(case_diagnoses(spark, tables_dir))


def case_patients_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact case rows and a HyperLogLog estimate of distinct case patients."""
    cases = case_diagnoses(spark, tables_dir)
    return cases.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("subject_id", rsd=0.005).cast("bigint").alias("n_patients"),
    )


def code_prefix_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Diagnosis rows whose code starts like a cardiac-arrest code, for exploring the coding."""
    return cohorts.code_prefix_search(read_table(spark, tables_dir, "diagnoses"))


def case_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case rows enriched with patient, admission and ICU stay details, before exclusions."""
    return _case_cohort(spark, tables_dir)


def excluded_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case cohort rows excluded for age under 18."""
    return cohorts.under_age(_case_cohort(spark, tables_dir))


def high_severity_subjects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients with any High-severity discrepancy (stay-window rules as coded)."""
    return _high_subjects(spark, tables_dir)


def excluded_by_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case cohort rows of patients with a High-severity discrepancy on any admission."""
    return cohorts.with_subjects(_case_cohort(spark, tables_dir), _high_subjects(spark, tables_dir))


def case_cohort_final_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The final case cohort without writing it."""
    return cohorts.apply_exclusions(_case_cohort(spark, tables_dir), _high_subjects(spark, tables_dir))


def case_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome, rounded stay lengths, unit and admission type of each final case row."""
    return outcomes.case_outcomes(case_cohort_final_rows(spark, tables_dir))


def _cohort_flow(spark: SparkSession, tables_dir: str, gap_rule: str) -> DataFrame:
    """Flow counts with High subjects from the given gap rule."""
    t = read_tables(spark, tables_dir)
    cases = cohorts.case_diagnoses(t["diagnoses"])
    cohort = cohorts.case_cohort(cases, t["patients"], t["admissions"], t["icustays"])
    high = quality.high_severity_subjects(t["icustays"], t["admissions"], gap_rule)
    return cohorts.cohort_flow(t["patients"], cases, cohort, high)


def cohort_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five flow-chart counts from all patients to the final case cohort."""
    return _cohort_flow(spark, tables_dir, "as_coded")


def cohort_flow_overhang(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flow-chart counts when the quality exclusion uses the overhang rule."""
    return _cohort_flow(spark, tables_dir, "overhang")


def patient_record_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Admissions and ICU stays of every case patient as one timeline with demographics."""
    t = read_tables(spark, tables_dir)
    cases = cohorts.case_diagnoses(t["diagnoses"])
    return cohorts.patient_record_trace(cases, t["patients"], t["admissions"], t["icustays"])


# --- outcomes -----------------------------------------------------------------------------


def care_unit_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stays, deaths, mortality and mean ICU stay per first care unit."""
    return outcomes.care_unit_breakdown(_icu(spark, tables_dir))


def age_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients, deaths and mortality per age band, one row per patient."""
    return outcomes.age_breakdown(_patient_rows(spark, tables_dir))


def admission_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients, deaths and mortality per admission type, one row per patient."""
    return outcomes.admission_breakdown(_patient_rows(spark, tables_dir))


def mortality_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overall in-hospital mortality over one row per ICU patient."""
    return outcomes.mortality_rate(_patient_rows(spark, tables_dir))


def los_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, exact median, minimum and maximum ICU stay over all cohort rows."""
    return outcomes.los_summary(_icu(spark, tables_dir))


def los_summary_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ICU stay summary with an approximate median for very large cohorts."""
    return outcomes.los_summary(_icu(spark, tables_dir), approx_accuracy=10_000)


# --- quality ------------------------------------------------------------------------------


def missingness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missingness of the admissions table."""
    return quality.missingness(read_table(spark, tables_dir, "admissions"), "admissions")


def missingness_all_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing counts and rates of every column of the four tables."""
    return quality.missingness_all(read_tables(spark, tables_dir, CLINICAL_TABLES))


def implausible_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients whose age is below 18 or above 120."""
    return quality.implausible_age(read_table(spark, tables_dir, "patients"))


def negative_los(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ICU stays with a negative recorded length."""
    return quality.negative_los(read_table(spark, tables_dir, "icustays"))


def death_outside_admission(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Admissions whose death time lies outside the admission window."""
    return quality.death_outside_admission(read_table(spark, tables_dir, "admissions"))


def death_window_direction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Admissions with death outside the window, and which side is breached."""
    return quality.death_window_direction(read_table(spark, tables_dir, "admissions"))


def death_flag_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Admissions whose death flag disagrees with the presence of a death time."""
    return quality.death_flag_mismatch(read_table(spark, tables_dir, "admissions"))


def discharge_before_admission(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Admissions discharged before they were admitted."""
    return quality.discharge_before_admission(read_table(spark, tables_dir, "admissions"))


def stay_outside_admission(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ICU stays that start before or end after the admission of their hadm_id."""
    return quality.stay_outside_admission(_pairs(spark, tables_dir))


def stay_gap_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start and end overhang in hours of each out-of-window ICU stay."""
    return quality.stay_gap_hours(_pairs(spark, tables_dir))


def stay_gap_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stay-window overhangs split into short (convention) and long (discrepancy) ones."""
    return quality.stay_gap_categories(_pairs(spark, tables_dir))


def duplicate_admissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every admission row whose hadm_id occurs more than once."""
    return quality.duplicate_admissions(read_table(spark, tables_dir, "admissions"))


def discrepancy_stay_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High entries for stays whose start gap is below minus six hours."""
    return quality.stay_start_entries(_pairs(spark, tables_dir))


def discrepancy_stay_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High entries for stays whose end gap is below minus six hours."""
    return quality.stay_end_entries(_pairs(spark, tables_dir))


def discrepancy_missing_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Medium completeness entries for admissions without a discharge location."""
    return quality.missing_field_entries(read_table(spark, tables_dir, "admissions"))


def discrepancy_log_rows(spark: SparkSession, tables_dir: str, gap_rule: str = "as_coded") -> DataFrame:
    """The numbered discrepancy log without writing it."""
    t = read_tables(spark, tables_dir, ("icustays", "admissions"))
    return quality.discrepancy_log(quality.log_entries(t["icustays"], t["admissions"], gap_rule))


def discrepancy_log_overhang(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The numbered log under the overhang rule the report describes."""
    return discrepancy_log_rows(spark, tables_dir, "overhang")


def discrepancy_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries per check type and severity; counting needs no record numbers."""
    t = read_tables(spark, tables_dir, ("icustays", "admissions"))
    return quality.discrepancy_summary(quality.log_entries(t["icustays"], t["admissions"]))


def quality_rule_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows flagged and patients affected by each quality rule, zeros included."""
    t = read_tables(spark, tables_dir, ("patients", "admissions", "icustays"))
    return quality.quality_rule_counts(t["patients"], t["admissions"], t["icustays"])


def admission_quality_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per admission id with every quality finding that touches it."""
    t = read_tables(spark, tables_dir, ("admissions", "icustays"))
    return quality.admission_quality_flags(t["admissions"], t["icustays"])


# --- risk model ---------------------------------------------------------------------------


def _features(spark: SparkSession, tables_dir: str, keep=()) -> DataFrame:
    """Risk features of the patient rows, keeping extra columns when asked."""
    return risk.risk_features(_patient_rows(spark, tables_dir), keep=keep)


def risk_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Death-risk predictors of each ICU patient: death, age, emergency, female, ICU stay."""
    return _features(spark, tables_dir)


def risk_model_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficients, standard errors, rows used and deviance of the death-risk model."""
    fit = risk.fit_logistic(_features(spark, tables_dir))
    return risk.coefficient_table(spark, fit)


def risk_odds_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Odds ratio, standard error, Wald z and p-value of each model term, 3 dp."""
    fit = risk.fit_logistic(_features(spark, tables_dir))
    return risk.odds_ratio_table(spark, fit)


def _fit_with_limits(spark: SparkSession, tables_dir: str):
    """Fit once and profile all limits over one persisted copy of the model rows."""
    features = risk.complete_rows(_features(spark, tables_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fit = risk.fit_logistic(features)
        return fit, risk.profile_limits(features, fit)
    finally:
        features.unpersist()


def risk_confidence_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """95% profile-likelihood limits of each odds ratio, 3 dp."""
    _, limits = _fit_with_limits(spark, tables_dir)
    return risk.confidence_table(spark, limits)


def risk_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ICU patient with the fitted in-sample probability of in-hospital death."""
    features = _features(spark, tables_dir)
    return risk.score(features, risk.fit_logistic(features))


def observed_expected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed against expected deaths over the scored patients."""
    return risk_scores(spark, tables_dir).transform(risk.observed_expected).drop("n_patients")


def observed_expected_by_unit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed against expected deaths per first care unit of each patient's kept stay."""
    features = _features(spark, tables_dir, keep=("first_careunit",))
    scored = risk.score(features, risk.fit_logistic(features))
    return risk.observed_expected(scored, ["first_careunit"]).orderBy(F.asc_nulls_last("first_careunit"))


def risk_holdout_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit on even patient ids, then calibration and concordance on both halves."""
    features = risk.complete_rows(_features(spark, tables_dir)).withColumn(
        "split", F.when(F.col("subject_id") % 2 == 0, F.lit("derivation")).otherwise(F.lit("validation"))
    )
    fit = risk.fit_logistic(features.where(F.col("split") == "derivation"))
    scored = risk.score(features, fit)
    oe = risk.observed_expected(scored, ["split"])
    conc = risk.c_statistic(scored, ["split"]).select("split", risk.rnd_col("c_statistic", 3).alias("c_statistic"))
    return oe.join(conc, ["split"], "left").orderBy("split")


# --- profiling ----------------------------------------------------------------------------


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and columns of each of the four clinical tables."""
    return profiling.table_shape(read_tables(spark, tables_dir, CLINICAL_TABLES))


def table_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first six admissions by hadm_id, admittime and dischtime."""
    return profiling.table_preview(read_table(spark, tables_dir, "admissions"), ["hadm_id", "admittime", "dischtime"])


def table_structure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, Spark SQL type and leading values of every column."""
    return profiling.table_structure(read_tables(spark, tables_dir, CLINICAL_TABLES))


def column_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing count and exact min, quartiles, mean and max of every column."""
    return profiling.column_summary(read_tables(spark, tables_dir, CLINICAL_TABLES))


def column_summary_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column summary in one pass per table, with approximate quartiles."""
    return profiling.column_summary(read_tables(spark, tables_dir, CLINICAL_TABLES), approx_accuracy=10_000)


def value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Diagnosis rows per ICD version."""
    return profiling.value_counts(read_table(spark, tables_dir, "diagnoses"), "icd_version")


def outcome_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each admission ended in death in hospital or discharge."""
    return profiling.outcome_status(read_table(spark, tables_dir, "admissions"))


# --- re-delivered admissions ----------------------------------------------------------------


def admissions_deduplicated(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Drop exact re-deliveries and write the de-duplicated admissions as Parquet."""
    path = f"{(out_dir or output_dir(spark)).rstrip('/')}/admissions_deduplicated"
    versions.drop_exact_copies(read_table(spark, tables_dir, "admissions")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def admissions_current_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each admission id resolved to one current record, with its version count."""
    return versions.current_versions(read_table(spark, tables_dir, "admissions"))


def admissions_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge yearly deliveries of admissions into a stored table, in year order.

    Deliveries are the admissions of one calendar year of admittime.  The table is
    stored by that year, so each delivery rewrites its own part and those that
    hold earlier rows of its admissions; applying one again changes nothing.
    """
    path = f"{(out_dir or output_dir(spark)).rstrip('/')}/admissions_upsert"
    deliveries = read_table(spark, tables_dir, "admissions").withColumn("delivery_year", F.year("admittime"))
    return versions.apply_deliveries(deliveries, path, "hadm_id", "delivery_year").drop("delivery_year")


def admission_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every version of each admission record, kept in a stored table that later deliveries extend.

    The first half of the delivery numbers starts the table and the second half is
    applied to it as a later load.
    """
    path = f"{(out_dir or output_dir(spark)).rstrip('/')}/admission_history"
    deliveries = read_table(spark, tables_dir, "admission_deliveries").select("delivery_seq", *ADMISSIONS_SCHEMA.fieldNames())
    low, high = deliveries.agg(F.min("delivery_seq"), F.max("delivery_seq")).first()
    middle = 0 if low is None else (low + high) // 2
    versions.start_history(path, deliveries.where(F.col("delivery_seq") <= middle))
    versions.extend_history(path, deliveries.where(F.col("delivery_seq") > middle))
    return versions.read_history(spark, path)


# --- follow-up ------------------------------------------------------------------------------


def icu_readmissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Continuous times in intensive care, with each return within 48 hours marked."""
    return followup.icu_episodes(read_table(spark, tables_dir, "icustays"))


def discrepancy_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Queries about a missing discharge location: answered or open, by which delivery, after how many days."""
    return followup.query_resolution(read_table(spark, tables_dir, "admission_deliveries"))


def mortality_after_discharge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deaths within 30, 90 and 365 days after ICU patients left hospital alive, per age band."""
    return followup.mortality_after_discharge(_patient_rows(spark, tables_dir), read_table(spark, tables_dir, "patients"))


def case_incidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cardiac arrests per 1,000 admissions and their survival, in total and per admission type."""
    t = read_tables(spark, tables_dir)
    cases = cohorts.case_diagnoses(t["diagnoses"])
    return followup.case_incidence(t["admissions"], t["patients"], cases, _high_subjects(spark, tables_dir))


def missed_case_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Diagnosis rows that the case cohort misses because of a misspelt code or a wrong coding version."""
    return followup.missed_case_codes(read_table(spark, tables_dir, "diagnoses"))


def audit_revision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit counts over the admissions as first delivered and as they stand now, with their change."""
    t = read_tables(spark, tables_dir, ("icustays", "patients", "diagnoses"))
    deliveries = read_table(spark, tables_dir, "admission_deliveries")
    # No other diagnoses count, so both versions read these few rows alone.
    t["diagnoses"] = staged(cohorts.case_diagnoses(t["diagnoses"]), "case-diagnoses")
    first, current = (
        followup.audit_counts(staged(version, "admissions-version"), **t)
        for version in followup.first_and_current(deliveries, ADMISSIONS_SCHEMA.fieldNames())
    )
    return followup.audit_revision(first, current)


def unit_discharge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Night-time discharges and returns within 48 hours per intensive care unit."""
    t = read_tables(spark, tables_dir, ("icustays", "admissions"))
    return followup.unit_discharge_quality(t["icustays"], t["admissions"])


def case_associated_diagnoses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much more often each diagnosis accompanies a cardiac arrest than another admission."""
    return followup.case_associated_diagnoses(read_table(spark, tables_dir, "diagnoses"))


def conflicting_admissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of admissions, as delivered last, that can't both be true of one patient."""
    deliveries = read_table(spark, tables_dir, "admission_deliveries")
    _, current = followup.first_and_current(deliveries, ["subject_id", "hadm_id", "admittime", "dischtime", "deathtime"])
    return timelines.conflicting_admissions(current)


def stay_link_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ICU stay with its admission, found by time where the stay names none of its patient."""
    t = read_tables(spark, tables_dir, ("icustays", "admissions"))
    return timelines.linked_stays(t["icustays"], t["admissions"])


# --- report tables --------------------------------------------------------------------------


def report_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing percentages per table and column with their audit notes."""
    missing = quality.missingness_all(read_tables(spark, tables_dir, CLINICAL_TABLES))
    return reporting.report_completeness(missing, read_table(spark, tables_dir, "audit_notes"))


def report_case_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nine labelled text fields of each final case, one row per field."""
    return reporting.report_case_profile(case_cohort_final_rows(spark, tables_dir))


def report_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline mortality, ICU stay and observed-to-expected figures as text rows."""
    icu = _icu(spark, tables_dir)
    patients = cohorts.first_row_per_patient(icu)
    features = risk.risk_features(patients)
    scored = risk.score(features, risk.fit_logistic(features))
    oe = risk.observed_expected(scored)
    return reporting.report_metrics(outcomes.mortality_rate(patients), outcomes.los_summary(icu), oe)


def report_breakdowns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three outcome breakdowns stacked under display headings."""
    icu = _icu(spark, tables_dir)
    patients = cohorts.first_row_per_patient(icu)
    return reporting.report_breakdowns(
        outcomes.care_unit_breakdown(icu), outcomes.age_breakdown(patients), outcomes.admission_breakdown(patients)
    )


def report_predictors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Odds ratios with limits and significance, intercept dropped, terms relabelled."""
    fit, limits = _fit_with_limits(spark, tables_dir)
    return reporting.report_predictors(risk.odds_ratio_table(spark, fit), risk.confidence_table(spark, limits))
