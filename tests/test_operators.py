"""Operators on small hand-built tables with known answers, odd rows included."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows
from wardwatch.functions.expressions import age_band, hours_between, rnd
from wardwatch.operators import cohorts, outcomes
from wardwatch.sources.tables import ADMISSIONS_SCHEMA, DIAGNOSES_SCHEMA, ICUSTAYS_SCHEMA, PATIENTS_SCHEMA

T0 = dt.datetime(2150, 1, 1, 0, 0)


def h(hours):
    return T0 + dt.timedelta(hours=hours)


def admission(subject, hadm, admit, disch, death=None, dloc="HOME", flag=0, atype="URGENT"):
    return (subject, hadm, admit, disch, death, atype, "P00001", "ER", dloc, "Medicare", "ENGLISH", "MARRIED", "WHITE", None, None, flag)


def test_rnd_rounds_halves_to_even(spark):
    rows = spark.createDataFrame([(6.25,), (6.35,), (0.125,), (None,), (1.0 / 16 * 100,)], "x double")
    got = [r[0] for r in rows.select(rnd("x", 1)).collect()]
    assert got[0] == 6.2 and got[3] is None
    assert got[4] == 6.2
    assert [r[0] for r in rows.select(rnd("x", 2)).collect()][2] == 0.12


def test_hours_are_exact_fractions(spark):
    df = spark.createDataFrame([(h(0), h(6.5)), (h(1), None)], "a timestamp_ntz, b timestamp_ntz")
    got = [r[0] for r in df.select(hours_between("b", "a")).collect()]
    assert got == [6.5, None]


def test_age_bands_boundaries(spark):
    df = spark.createDataFrame([(a,) for a in (5, 39, 40, 59, 60, 79, 80, 150, None)], "age int")
    got = [r[0] for r in df.select(age_band("age")).collect()]
    assert got == ["Under 40", "Under 40", "40-59", "40-59", "60-79", "60-79", "80 and over", "80 and over", None]


def test_case_codes_are_exact_text(spark):
    # Made-up diagnosis rows, including miscoded variants that must not match.
    rows = [
        (1, 10, 1, "I469", 10), (2, 20, 1, "i469", 10), (3, 30, 1, "I46.9", 10), (4, 40, 1, " I469", 10),
        (5, 50, 1, "4275 ", 9), (6, 60, 1, "I468", 10), (7, 70, 1, "42750", 9), (8, 80, 1, "4275", 9),
        (9, 90, 1, "4275", 10), (10, None, 1, None, 10), (11, 110, 1, "I46", None), (1, 10, 1, "I469", 10),
    ]
    dx = spark.createDataFrame(rows, DIAGNOSES_SCHEMA)
    exact = sorted(r.subject_id for r in cohorts.case_diagnoses(dx).collect())
    assert exact == [1, 1, 8]
    prefix = sorted(r.subject_id for r in cohorts.code_prefix_search(dx).collect())
    assert prefix == [1, 1, 3, 5, 6, 7, 8]


def test_icu_cohort_and_patient_grain(spark):
    pats = spark.createDataFrame([(1, "F", 70, 2150, None), (2, "M", 30, 2150, None), (3, None, None, 2150, None)], PATIENTS_SCHEMA)
    adm = spark.createDataFrame(
        [admission(1, 10, h(0), h(48), flag=1), admission(1, 11, h(100), h(148), flag=0), admission(2, 20, h(0), h(24), flag=None)],
        ADMISSIONS_SCHEMA,
    )
    stays = spark.createDataFrame(
        [
            (1, 11, 501, "CCU", "CCU", h(101), h(120), 0.8),
            (1, 10, 502, "MICU", "MICU", h(1), h(40), 1.6),
            (2, 20, 600, None, None, h(1), h(20), None),
            (3, None, 700, "SICU", "SICU", h(1), h(2), 0.04),
        ],
        ICUSTAYS_SCHEMA,
    )
    icu = cohorts.icu_cohort(stays, adm, pats)
    assert icu.count() == 4
    first = {r.subject_id: r for r in cohorts.first_row_per_patient(icu).collect()}
    # The kept stay is the smallest stay_id, so patient 1 counts as a survivor.
    assert first[1].stay_id == 501 and first[1].in_hospital_death is False
    rate = outcomes.mortality_rate(cohorts.first_row_per_patient(icu)).first()
    assert rate.total_patients == 3 and rate.deaths is None
    units = {r.first_careunit: (r.n_stays, r.n_deaths) for r in outcomes.care_unit_breakdown(icu).collect()}
    assert units == {"CCU": (1, 0), "MICU": (1, 1), None: (1, None), "SICU": (1, None)}


def test_case_cohort_null_keys_and_exclusions(spark):
    pats = spark.createDataFrame([(1, "F", 17, 2150, None), (2, "M", None, 2150, None), (3, "M", 50, 2150, None)], PATIENTS_SCHEMA)
    dx = spark.createDataFrame([(1, 10, 1, "I46", 10), (2, None, 1, "4275", 9), (3, 30, 1, "I469", 10), (3, 30, 2, "I460", 10)], DIAGNOSES_SCHEMA)
    adm = spark.createDataFrame([admission(1, 10, h(0), h(24)), admission(3, 30, h(0), h(24))], ADMISSIONS_SCHEMA)
    stays = spark.createDataFrame(
        [(2, None, 900, "MICU", "MICU", h(0), h(5), 0.2), (3, 30, 901, "MICU", "MICU", h(1), h(5), 0.2), (3, 30, 902, "CCU", "CCU", h(6), h(9), 0.1)],
        ICUSTAYS_SCHEMA,
    )
    cases = cohorts.case_diagnoses(dx)
    cohort = cohorts.case_cohort(cases, pats, adm, stays)
    rows = cohort.collect()
    assert len(rows) == 1 + 1 + 4
    assert [r.stay_id for r in rows if r.subject_id == 2] == [900]
    none = spark.createDataFrame([], "subject_id bigint")
    flow = {r.step: r.n for r in cohorts.cohort_flow(pats, cases, cohort, spark.createDataFrame([(3,)], "subject_id bigint")).collect()}
    assert flow == {"all_patients": 3, "code_identified": 4, "excluded_under_18": 1, "excluded_high_severity": 4, "final_cohort": 0}
    final = cohorts.apply_exclusions(cohort, none)
    assert sorted(r.subject_id for r in final.collect()) == [3, 3, 3, 3]
