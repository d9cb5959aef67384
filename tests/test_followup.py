"""Follow-up operators on small tables made up for the tests, with answers worked out by hand."""

import datetime as dt
import os
import re

import pytest
from pyspark.sql.types import LongType, StructField, StructType, TimestampNTZType

from wardwatch.operators import followup, timelines, versions
from wardwatch.operators.cohorts import case_diagnoses
from wardwatch.plans import batch
from wardwatch.sources.tables import ADMISSIONS_SCHEMA, DIAGNOSES_SCHEMA, ICUSTAYS_SCHEMA, PATIENTS_SCHEMA

T0 = dt.datetime(2150, 1, 1)


def h(hours):
    return None if hours is None else T0 + dt.timedelta(hours=hours)


def admission(subject, hadm, admit=0, disch=100, kind="URGENT", flag=0, place="HOME"):
    return (subject, hadm, h(admit), h(disch), None, kind, "P00001", "ER", place, "Medicare", "ENGLISH", "MARRIED", "WHITE", None, None, flag)


def stays(spark, spans):
    rows = [(s, a, i, "Medical ICU", "Medical ICU", h(low), h(high), None) for i, (s, a, low, high) in enumerate(spans)]
    return spark.createDataFrame(rows, ICUSTAYS_SCHEMA)


def test_stays_that_run_into_each_other_are_one_episode(spark):
    spans = [
        (1, 10, 0, 50), (1, 10, 10, 20), (1, 10, 30, 60),  # one nested, and one that only the long stay links
        (1, 10, 60, 70),  # touches
        (1, 10, 118, 120),  # back after 48 hours
        (1, 10, 168.5, 170),  # after 48.5 hours
        (1, 11, 171, 180),  # another admission
        (2, None, 0, 1), (2, 20, 0, None), (2, 20, 5, 4),  # can't be placed
        (2, 20, 7, 7),  # no length
    ]
    icustays = stays(spark, spans)
    got = followup.icu_episodes(icustays.union(icustays.where("stay_id = 1"))).collect()
    rows = {(r.subject_id, r.hadm_id, r.episode_no): (r.start_time, r.end_time, r.n_stays, r.hours_since_previous, r.readmission) for r in got}
    assert rows == {
        (1, 10, 1): (h(0), h(70), 4, None, False),
        (1, 10, 2): (h(118), h(120), 1, 48.0, True),
        (1, 10, 3): (h(168.5), h(170), 1, 48.5, False),
        (1, 11, 1): (h(171), h(180), 1, None, False),
        (2, 20, 1): (h(7), h(7), 1, None, False),
    }


def test_a_withdrawn_value_is_no_answer(spark):
    rows = [
        (5, h(0), 1, None), (6, h(24), 1, "HOME"), (9, h(48), 1, None), (12, h(60), 1, ""), (13, h(90), 1, "DIED"),
        (1, h(0), 2, "HOME"), (2, h(1), 2, None),
        (3, h(0), 3, "HOME"),
        (8, h(30), 4, None), (7, h(99), 4, None), (10, None, 4, "HOME"),
        (20, h(50), 5, None), (21, h(26), 5, "HOME"),
    ]
    deliveries = spark.createDataFrame(rows, "delivery_seq long, loaded_at timestamp_ntz, hadm_id long, discharge_location string")
    got = {r.hadm_id: tuple(r)[1:] for r in followup.query_resolution(deliveries).collect()}
    assert got == {
        1: (5, 5, "resolved", 12, "DIED", 2.5),
        2: (2, 2, "open", None, None, None),
        4: (3, 7, "resolved", 10, "HOME", None),
        5: (2, 20, "resolved", 21, "HOME", -1.0),
    }


def test_deaths_count_from_the_day_of_discharge_to_each_horizon(spark):
    days = {1: 0, 2: 30, 3: 31, 4: 90, 5: 365, 6: 366, 7: None, 8: -1, 9: 5, 10: 5}
    left = dt.datetime(2150, 3, 1, 23, 50)
    rows = [(i, left if i != 10 else None, i == 9, "60-79") for i in days]
    patient_rows = spark.createDataFrame(rows, "subject_id long, dischtime timestamp_ntz, in_hospital_death boolean, age_band string")
    dod = [(i, "F", 70, 2150, None if d is None else left.date() + dt.timedelta(days=d)) for i, d in days.items()]
    got = followup.mortality_after_discharge(patient_rows, spark.createDataFrame(dod, PATIENTS_SCHEMA)).collect()
    assert sorted(tuple(r) for r in got) == [("60-79", 30, 7, 2, 28.6), ("60-79", 90, 7, 4, 57.1), ("60-79", 365, 7, 5, 71.4)]


def test_an_admission_of_two_types_counts_once_in_each_and_once_in_all(spark):
    rows = [
        admission(1, 10, kind="URGENT"), admission(1, 10, kind="ELECTIVE", flag=1), admission(1, 10, kind="URGENT"),
        admission(2, 20, kind="URGENT"), admission(2, 21, kind=None), admission(3, 30), admission(4, 40), admission(5, 50),
    ]
    patients = [(1, "F", 70, 2150, None), (2, "F", 18, 2150, None), (3, "F", 17, 2150, None), (4, "F", None, 2150, None), (5, "F", 50, 2150, None)]
    diagnoses = [(1, 10, 1, "I469", 10), (1, 10, 2, "4275", 9), (1, 20, 1, "I469", 10), (2, 21, 1, "I46", 10), (3, 30, 1, "I46", 10)]
    got = followup.case_incidence(
        spark.createDataFrame(rows, ADMISSIONS_SCHEMA), spark.createDataFrame(patients, PATIENTS_SCHEMA),
        case_diagnoses(spark.createDataFrame(diagnoses, DIAGNOSES_SCHEMA)), spark.createDataFrame([(5,)], "subject_id long"),
    ).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in got} == {
        ("total", None): (3, 2, 1, 2000 / 3, 50.0),
        ("type", "URGENT"): (2, 1, 1, 500.0, 0.0),
        ("type", "ELECTIVE"): (1, 1, 1, 1000.0, 0.0),
        ("type", None): (1, 1, 0, 1000.0, 100.0),
    }


def test_codes_are_repaired_before_they_are_matched(spark):
    rows = [
        (1, 1, 1, "I469", 10), (1, 1, 2, "i46.9", 10), (2, 2, 1, "I469", 9), (3, 3, 1, "42 7.5\t", None), (4, 4, 1, "I468", 10),
        (5, 5, 1, "42750", 9), (6, 6, 1, None, 10), (7, 7, 1, "\ni46\r", 10), (7, 7, 1, "\ni46\r", 10), (8, 8, 1, "I-469", 10),
    ]
    got = followup.missed_case_codes(spark.createDataFrame(rows, DIAGNOSES_SCHEMA)).collect()
    assert sorted((r.subject_id, r.repaired_code, r.misspelt, r.wrong_version, r.missed_patient) for r in got) == [
        (1, "I469", True, False, False), (2, "I469", False, True, True), (3, "4275", True, True, True),
        (7, "I46", True, False, True), (7, "I46", True, False, True),
    ]


def test_repeated_equal_deliveries_change_no_audit_count(spark, data_dir, tmp_path):
    tables = os.path.join(data_dir, "sf0.001")
    names = ", ".join(ADMISSIONS_SCHEMA.fieldNames())
    once = spark.read.parquet(f"{tables}/admissions.parquet").dropDuplicates(["hadm_id"])
    once.createOrReplaceTempView("once")
    spark.sql(f"select hadm_id * 2 + n as delivery_seq, timestamp_ntz'2150-01-01' as loaded_at, {names} from once, (select explode(array(0, 1)) as n)").write.parquet(f"{tmp_path}/admission_deliveries.parquet")
    for name in ("patients", "icustays", "diagnoses"):
        os.symlink(f"{tables}/{name}.parquet", f"{tmp_path}/{name}.parquet")
    got = {r.metric: tuple(r)[1:] for r in batch.audit_revision(spark, str(tmp_path)).collect()}
    assert len(got) == 6 and all(change == 0 and first == current for first, current, change in got.values())
    assert got["icu_survivors"][0] > 0 and got["high_entries"][0] > 0


def test_audit_counts_follow_a_corrected_admission(spark):
    # The stay began ten hours after admission at first; the correction moves the admission to its start.
    first = spark.createDataFrame([admission(1, 10, admit=0, disch=30, place=None)], ADMISSIONS_SCHEMA)
    current = spark.createDataFrame([admission(1, 10, admit=11, disch=19, flag=1)], ADMISSIONS_SCHEMA)
    others = {
        "icustays": stays(spark, [(1, 10, 10, 20)]),
        "patients": spark.createDataFrame([(1, "F", 70, 2150, None)], PATIENTS_SCHEMA),
        "diagnoses": spark.createDataFrame([(1, 10, 1, "I469", 10)], DIAGNOSES_SCHEMA),
    }
    counts = [followup.audit_counts(x, **others) for x in (first, current)]
    got = {r.metric: (r.first_value, r.current_value, r.change) for r in followup.audit_revision(*counts).collect()}
    assert got == {
        "high_entries": (0, 0, 0), "medium_entries": (1, 0, -1), "high_severity_patients": (0, 0, 0),
        "case_cohort_rows": (1, 1, 0), "icu_deaths": (0, 1, 1), "icu_survivors": (1, 0, -1),
    }


def test_versions_of_an_audit_share_one_reading_of_the_diagnoses(spark, tmp_path, monkeypatch):
    deliveries = [(i, T0, *admission(1, 10, disch=30, place=place)) for i, place in enumerate([None, "HOME"])]
    order = StructType([StructField("delivery_seq", LongType()), StructField("loaded_at", TimestampNTZType())])
    # A repeated row and one without an admission count; rows without a code, version or case code don't.
    diagnoses = [(1, 10, 1, "I469", 10), (1, 10, 1, "I469", 10), (1, None, 2, "4275", 9), (1, 10, 3, None, 10), (1, 10, 4, "I469", None), (1, 10, 5, "J18", 10)]
    tables = {
        "admission_deliveries": spark.createDataFrame(deliveries, StructType(order.fields + ADMISSIONS_SCHEMA.fields)),
        "icustays": stays(spark, [(1, 10, 10, 20)]),
        "patients": spark.createDataFrame([(1, "F", 70, 2150, None)], PATIENTS_SCHEMA),
        "diagnoses": spark.createDataFrame(diagnoses, DIAGNOSES_SCHEMA),
    }
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    count, read = followup.audit_counts, []

    def counted(admissions, **others):
        read.append(others["diagnoses"].inputFiles())
        return count(admissions, **others)

    monkeypatch.setattr(followup, "audit_counts", counted)
    got = {r.metric: tuple(r)[1:] for r in batch.audit_revision(spark, str(tmp_path)).collect()}
    assert got["case_cohort_rows"] == (3, 3, 0) and got["medium_entries"] == (1, 0, -1)
    assert len(read) == 2 and read[0] == read[1] and not any("diagnoses.parquet" in name for name in read[0])


def _files(folder):
    return {os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_a_merge_rewrites_only_the_parts_it_touches(spark, tmp_path):
    path = str(tmp_path / "target")
    schema = "k long, v string, part int"

    def rows():
        return sorted(tuple(r) for r in spark.read.schema(schema).parquet(path).collect())

    first = spark.createDataFrame([(1, "a", 1), (2, "a", 2), (3, "a", 3), (4, "a", 3)], schema)
    versions.apply_deliveries(first.selectExpr("k", "v", "part"), path, "k", "part")
    before = _files(path)
    # A new key leaves every stored file as it is.
    versions.merge_into_table(path, spark.createDataFrame([(5, "b", 1)], schema), "k", "part")
    assert before < _files(path)
    before = _files(path)
    # One key changes within its part; another one leaves part 2 without rows.
    later = spark.createDataFrame([(3, "c", 3), (2, "c", 4)], schema)
    for _ in range(2):
        versions.merge_into_table(path, later, "k", "part")
        assert rows() == [(1, "a", 1), (2, "c", 4), (3, "c", 3), (4, "a", 3), (5, "b", 1)]
    assert {f for f in before if "part=1" in f} == {f for f in _files(path) if "part=1" in f}


def test_deliveries_find_the_parts_they_replace_in_one_pass(spark, tmp_path, monkeypatch):
    # Key 1 comes in parts 1, 2 and 4, key 2 in 1 and 4; rows without a key replace nothing.
    rows = [(1, "a", 1), (2, "a", 1), (3, "a", 1), (None, "a", 1), (1, "b", 2), (None, "a", 2), (None, "a", 2), (4, "c", 3), (1, "d", 4), (2, "d", 4), (2, "e", 4)]
    held, merge = [], versions.merge_into_table
    monkeypatch.setattr(versions, "merge_into_table", lambda *args: (held.append(args[4]), merge(*args)))
    got = versions.apply_deliveries(spark.createDataFrame(rows, "k long, v string, part int"), str(tmp_path / "target"), "k", "part")
    want = [(None, "a", 1), (None, "a", 2), (1, "d", 4), (2, "d", 4), (3, "a", 1), (4, "c", 3)]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    assert held == [{1}, set(), {1, 2}]


@pytest.mark.parametrize("name", ["icu_readmissions", "discrepancy_resolution", "case_incidence", "missed_case_codes", "mortality_after_discharge"])
def test_empty_tables_give_no_groups(spark, data_dir, tmp_path, name):
    for table in ("patients", "admissions", "admission_deliveries", "icustays", "diagnoses"):
        spark.read.parquet(f"{data_dir}/sf0.001/{table}.parquet").limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    got = [tuple(r) for r in getattr(batch, name)(spark, str(tmp_path)).collect()]
    assert got == ([("total", None, 0, 0, 0, None, None)] if name == "case_incidence" else [])


def with_death(row, hours):
    return (*row[:4], h(hours), *row[5:])


def test_discharges_at_night_and_returns_count_against_the_unit_left(spark):
    rows = [
        (1, 10, 1, "A", "A", h(0), h(12), None), (1, 10, 2, "A", "B", h(10), h(22), None),  # one episode, left B at 22:00
        (1, 10, 3, "A", "A", h(60), h(79), None),  # back after 38 hours, left at 07:00
        (2, 20, 4, "A", "A", h(0), h(30.9), None),  # left at 06:54
        (3, 30, 5, "A", "A", h(0), h(9), None),  # died as the stay ended
        (4, 40, 6, "A", None, h(0), h(9), None),
    ]
    icustays = spark.createDataFrame(rows, ICUSTAYS_SCHEMA)
    admissions = spark.createDataFrame([with_death(admission(3, 30), 9), with_death(admission(1, 10), 90), admission(2, 20)], ADMISSIONS_SCHEMA)
    got = followup.unit_discharge_quality(icustays.union(icustays), admissions.union(admissions)).collect()
    assert {tuple(r) for r in got} == {("B", 1, 1, 1, 100.0, 100.0), ("A", 2, 1, 0, 50.0, 0.0), (None, 1, 0, 0, 0.0, 0.0)}


def test_codes_are_judged_among_admissions_of_their_version(spark):
    codes = {1: ["I469", "X"], 2: ["I462"], 3: ["X", "X"], 4: ["Y"], 5: [None]}
    rows = [(1, hadm, 1, code, 10) for hadm, found in codes.items() for code in found] + [(1, 6, 1, "X", 9), (1, None, 1, "X", 10)]
    got = followup.case_associated_diagnoses(spark.createDataFrame(rows, DIAGNOSES_SCHEMA)).collect()
    # X: one case and one other with it, one case and two others without it.
    assert {tuple(r) for r in got} == {(10, "X", 2, 1, 2.0), (10, "Y", 1, 0, 0.0), (9, "X", 1, 0, None)}


def test_admissions_conflict_by_overlap_or_after_a_death(spark):
    rows = [
        admission(1, 10, 0, 2000), admission(1, 11, 1000, 1010), admission(1, 12, 1010, 1020), admission(1, 13, 2000, 2001),
        with_death(admission(2, 20, 0, 50), 40), admission(2, 21, 45, 60), admission(2, 22, 900, None), admission(2, 23, 0, None),
        admission(3, 31, 0, 9), admission(3, 30, 0, 5), admission(4, 40, 0, 5),
    ]
    got = timelines.conflicting_admissions(spark.createDataFrame(rows, ADMISSIONS_SCHEMA)).collect()
    assert sorted(tuple(r) for r in got if r.subject_id != 2) == [(1, 10, 11, 10.0, False), (1, 10, 12, 10.0, False), (3, 30, 31, 5.0, False)]
    assert {tuple(r) for r in got if r.subject_id == 2} == {(2, 20, 21, 5.0, True), (2, 20, 22, None, True)}


def test_stays_are_linked_by_time_only_where_their_admission_is_unknown(spark):
    admissions = spark.createDataFrame(
        [admission(1, 10, 6, 2000), admission(1, 11, 100, 200), admission(1, 12, 3000, None), admission(2, 20, 0, 9)], ADMISSIONS_SCHEMA
    )
    icustays = stays(spark, [(1, 10, 5000, 5001), (1, None, 0, 1), (1, 99, 2000, 2001), (1, 20, 150, 151), (1, None, 3001, 3002), (1, None, -0.1, 1)])
    got = timelines.linked_stays(icustays.union(icustays), admissions.union(admissions)).collect()
    assert sorted((r.stay_id, r.link, r.linked_hadm_id) for r in got)[::2] == [
        (0, "given", 10), (1, "repaired", 10), (2, "repaired", 10), (3, "ambiguous", None), (4, "none", None), (5, "none", None)
    ]
    assert len(got) == 12


def test_a_stored_history_grows_by_new_versions_only(spark, tmp_path):
    rows = [(1, 1, "a", None), (2, 1, "a", None), (3, 1, "b", 5), (4, 2, "x", 1), (5, 1, "a", None), (6, 2, "x", 1), (7, 3, None, None)]
    deliveries = spark.createDataFrame(rows, "delivery_seq long, hadm_id long, place string, flag int")
    want = {
        (1, 1, 3, None, 1, "a", None), (2, 3, 5, "place,flag", 1, "b", 5), (3, 5, None, "place,flag", 1, "a", None),
        (1, 4, None, None, 2, "x", 1), (1, 7, None, None, 3, None, None),
    }
    assert {tuple(r) for r in versions.version_history(deliveries).collect()} == want
    path = str(tmp_path / "history")
    versions.start_history(path, deliveries.where("delivery_seq <= 2"))
    for low, high in ((3, 4), (5, 7), (1, 7), (2, 3)):  # the last two were applied before
        versions.extend_history(path, deliveries.where(f"delivery_seq between {low} and {high}"))
        if high == 7:
            assert sorted(map(tuple, versions.read_history(spark, path).collect()), key=str) == sorted(want, key=str)
    assert spark.read.parquet(path).count() == len(want)


def test_new_versions_are_found_with_one_shuffle_of_their_rows(spark):
    rows = [(1, 1, "a"), (2, 1, "b"), (2, 1, "b"), (3, 1, "b"), (4, 2, None), (5, 2, None), (6, None, "c"), (7, None, "c"), (8, None, "d")]
    deliveries = spark.createDataFrame(rows, "delivery_seq long, hadm_id long, place string")
    found = versions.new_versions(deliveries.where("delivery_seq = 1"), deliveries)
    assert sorted(map(tuple, found.collect())) == [(2, 1, "b"), (4, 2, None), (6, None, "c"), (8, None, "d")]
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert re.search(r"hashpartitioning\(hadm_id#\w+, \d+\)", plan) and not re.search(r"hashpartitioning\(hadm_id#\w+, delivery_seq", plan)
