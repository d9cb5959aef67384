"""CSV ingest and result round trips; de-duplication, merges and current versions."""

import datetime as dt
import gzip
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows
from wardwatch.operators import versions
from wardwatch.plans import batch
from wardwatch.sources.csv_files import ingest_tables, read_csv_table, read_result_csv, write_result_csv
from wardwatch.sources.tables import ADMISSIONS_SCHEMA, DIAGNOSES_SCHEMA, PATIENTS_SCHEMA, read_table

T0 = dt.datetime(2150, 1, 1, 8, 30)


def test_raw_csv_keeps_codes_and_letters(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "diagnoses.csv.gz")
    # Made-up coded rows with padded fields, NA and empty values and an extra column.
    text = "subject_id,hadm_id,seq_num,icd_code,icd_version,note\n 1 ,10,1, 0389 ,9,x\n2,NA,2,I469,10,\n3,,3,NA,,y\n"
    with gzip.open(path, "wt", encoding="utf-8") as fh:
        fh.write(text)
    df = read_csv_table(spark, path, DIAGNOSES_SCHEMA)
    rows = df.orderBy("subject_id").collect()
    assert df.columns == ["subject_id", "hadm_id", "seq_num", "icd_code", "icd_version", "note"]
    assert [tuple(r) for r in rows] == [(1, 10, 1, "0389", 9, "x"), (2, None, 2, "I469", 10, None), (3, None, 3, None, None, "y")]
    pats = os.path.join(folder, "patients.csv.gz")
    with gzip.open(pats, "wt", encoding="utf-8") as fh:
        fh.write("gender,subject_id,anchor_age,anchor_year,dod\nF,7,NaN,2150,2151-02-03\n")
    counts = ingest_tables(spark, {"patients": pats}, {"patients": PATIENTS_SCHEMA}, os.path.join(folder, "staged"))
    assert [tuple(r) for r in counts.collect()] == [("patients", 1, 5)]
    staged = spark.read.parquet(os.path.join(folder, "staged", "patients.parquet")).first()
    assert staged.gender == "F" and staged.anchor_age is None and staged.dod == dt.date(2151, 2, 3)


def test_ingest_round_trip_of_a_real_table(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = read_table(spark, tables, "admissions")
    src.coalesce(1).write.option("header", True).option("nullValue", "NA").option("compression", "gzip").csv(f"{folder}/raw")
    raw = [f for f in os.listdir(f"{folder}/raw") if f.endswith(".csv.gz")][0]
    back = read_csv_table(spark, f"{folder}/raw/{raw}", ADMISSIONS_SCHEMA)
    trimmed = src.select(*[F.trim(c).alias(c) if t == "string" else F.col(c) for c, t in src.dtypes])
    trimmed = trimmed.select(*[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c) for c, t in src.dtypes])
    assert_same_rows([tuple(r) for r in back.collect()], [tuple(r) for r in trimmed.collect()])


def test_result_csv_round_trip_keeps_values(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up result rows: a leading-zero code, the letter F, nulls, empty text, non-ASCII text and fractional seconds.
    rows = [
        (1, "0389", "F", True, T0, 1.0 / 3.0, "café — unit"),
        (2, None, "", None, None, None, None),
        (2, None, "", None, None, None, None),
        (3, "I469", "M", False, T0.replace(microsecond=250000), 2.0, "NA-free"),
    ]
    schema = "id bigint, code string, gender string, died boolean, at timestamp_ntz, los double, note string"
    df = spark.createDataFrame(rows, schema)
    assert write_result_csv(df, f"{folder}/out") == len(rows)
    back = read_result_csv(spark, f"{folder}/out", df.schema)
    assert_same_rows([tuple(r) for r in back.collect()], rows, rel_tol=0)
    assert write_result_csv(df.where("id > 100"), f"{folder}/empty") == 0


def test_merge_is_idempotent_and_latest_wins(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string")
    delivery = spark.createDataFrame([(2, "c"), (3, "d"), (3, "e")], "k bigint, v string")
    once = versions.merge_delivery(target, delivery, "k")
    twice = versions.merge_delivery(once, delivery, "k")
    assert sorted(map(tuple, once.collect())) == [(1, "a"), (2, "c"), (3, "d")]
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_upsert_matches_latest_year_rows(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    result = batch.admissions_upsert(spark, tables)
    adm = read_table(spark, tables, "admissions").withColumn("y", F.year("admittime"))
    latest = adm.groupBy("hadm_id").agg(F.max("y").alias("y"))
    allowed = {tuple(r) for r in adm.join(latest, ["hadm_id", "y"]).drop("y").select(*ADMISSIONS_SCHEMA.fieldNames()).collect()}
    got = [tuple(r) for r in result.collect()]
    assert len(got) == adm.select("hadm_id").distinct().count()
    assert len({r[1] for r in got}) == len(got)
    assert all(r in allowed for r in got)


def test_current_versions_prefers_complete_rows(spark):
    rows = [
        (1, 10, T0, T0.replace(hour=20), None, "URGENT", "P1", "ER", None, "M", "EN", "S", "W", None, None, 0),
        (1, 10, T0, T0.replace(hour=21), None, "URGENT", "P1", "ER", "HOME", "M", "EN", "S", "W", None, None, 0),
        (1, 10, T0, T0.replace(hour=21), None, "URGENT", "P1", "ER", "HOME", "M", "EN", "S", "W", None, None, 0),
        (2, 20, T0, T0, None, "URGENT", "P1", "ER", "HOME", "M", "EN", "S", "W", None, None, 0),
    ]
    df = spark.createDataFrame(rows, ADMISSIONS_SCHEMA)
    got = {r.hadm_id: (r.discharge_location, r.n_versions) for r in versions.current_versions(df).collect()}
    assert got == {10: ("HOME", 2), 20: ("HOME", 1)}
    assert versions.drop_exact_copies(df).count() == 3


def test_current_versions_keeps_each_record_without_a_key(spark):
    rows = [
        (3, None, T0, T0.replace(hour=5), None, "URGENT", "P1", "ER", "HOME", "M", "EN", "S", "W", None, None, 0),
        (3, None, T0, T0.replace(hour=5), None, "URGENT", "P1", "ER", "HOME", "M", "EN", "S", "W", None, None, 0),
        (4, None, T0, T0.replace(hour=6), None, "URGENT", "P1", "ER", None, "M", "EN", "S", "W", None, None, 0),
        (1, 10, T0, T0.replace(hour=21), None, "URGENT", "P1", "ER", "HOME", "M", "EN", "S", "W", None, None, 0),
    ]
    df = spark.createDataFrame(rows, ADMISSIONS_SCHEMA)
    got = sorted((r.subject_id, r.hadm_id, r.n_versions) for r in versions.current_versions(df).collect())
    assert got == [(1, 10, 1), (3, None, 1), (4, None, 1)]
    assert versions.current_versions(df).columns == [*df.columns, "n_versions"]


def test_ordered_merge_equals_one_merge_per_delivery(spark):
    # Made-up deliveries: key 1 is re-delivered in order 2 and twice in order 3.
    target = spark.createDataFrame([(1, "t1"), (9, "t9")], "k bigint, v string")
    rows = [(1, "a", 1), (2, "b", 1), (1, "c", 2), (3, "d", 2), (1, "f", 3), (1, "e", 3), (2, None, 3)]
    deliveries = spark.createDataFrame(rows, "k bigint, v string, n int")
    folded = target
    for n in (1, 2, 3):
        folded = versions.merge_delivery(folded, deliveries.where(F.col("n") == n).drop("n"), "k")
    once = versions.merge_deliveries(target, deliveries, "k", "n")
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, folded.collect()), key=str)
    assert dict(map(tuple, once.collect())) == {1: "e", 2: None, 3: "d", 9: "t9"}
    again = versions.merge_delivery(once, deliveries.where(F.col("n") == 3).drop("n"), "k")
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, once.collect()), key=str)


def test_merges_keep_rows_without_a_key(spark):
    # Made-up deliveries: rows with no key in the target and in two deliveries, one of them repeated.
    target = spark.createDataFrame([(1, "t1"), (None, "tn"), (None, "tn")], "k bigint, v string")
    rows = [(None, "x", 1), (None, "x", 1), (1, "a", 1), (None, "x", 2), (None, "tn", 2), (None, None, 2)]
    deliveries = spark.createDataFrame(rows, "k bigint, v string, n int")
    folded = target
    for n in (1, 2):
        folded = versions.merge_delivery(folded, deliveries.where(F.col("n") == n).drop("n"), "k")
    once = versions.merge_deliveries(target, deliveries, "k", "n")
    want = [(1, "a"), (None, "tn"), (None, "tn"), (None, "x"), (None, None)]
    assert sorted(map(tuple, folded.collect()), key=str) == sorted(want, key=str)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(want, key=str)
    again = versions.merge_delivery(once, deliveries.where(F.col("n") == 2).drop("n"), "k")
    assert sorted(map(tuple, again.collect()), key=str) == sorted(want, key=str)


def test_result_csv_keeps_spaces_quotes_and_missing_like_text(spark):
    values = [" lead", "trail ", 'a "quoted", part', "back\\slash", "\\", "two\nlines", "NA", "\\NA", "", None, "tab\t"]
    df = spark.createDataFrame(list(enumerate(values)), "id long, value string")
    path = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/out"
    write_result_csv(df, path)
    back = read_result_csv(spark, path, df.schema)
    assert [r["value"] for r in back.orderBy("id").collect()] == values


def test_raw_csv_files_may_order_their_columns_differently(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with gzip.open(f"{folder}/a.csv.gz", "wt") as f:
        f.write('subject_id,gender,note\n1,F,"says ""hi"", twice"\n')
    with gzip.open(f"{folder}/b.csv.gz", "wt") as f:
        f.write("gender,subject_id\nM,2\n")
    rows = read_csv_table(spark, folder, PATIENTS_SCHEMA).orderBy("subject_id").collect()
    assert [(r["subject_id"], r["gender"], r["note"]) for r in rows] == [(1, "F", 'says "hi", twice'), (2, "M", None)]


@pytest.mark.parametrize("row", ["1,F,too,many,fields", "1"])
def test_raw_csv_rows_with_a_wrong_number_of_fields_fail(spark, row):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with gzip.open(f"{folder}/a.csv.gz", "wt") as f:
        f.write(f"subject_id,gender\n2,M\n{row}\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        read_csv_table(spark, folder, PATIENTS_SCHEMA).collect()


def test_raw_csv_names_may_hold_spaces_and_percent_signs(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/raw extracts"
    os.mkdir(folder)
    for i, (name, header) in enumerate([("part 1 of 50%.csv", "subject_id,gender"), ("part %20 2.csv", "gender,subject_id"), ("part 3.csv", "subject_id,gender")]):
        with open(f"{folder}/{name}", "w") as f:
            f.write(f"\n{header}\n{'F,' if i == 1 else ''}{i}{'' if i == 1 else ',F'}\n")
    open(f"{folder}/empty.csv", "w").close()
    rows = read_csv_table(spark, folder, PATIENTS_SCHEMA).orderBy("subject_id").collect()
    assert [(r["subject_id"], r["gender"]) for r in rows] == [(0, "F"), (1, "F"), (2, "F")]


def test_raw_csv_headers_take_as_many_jobs_for_many_files_as_for_few(spark):
    def jobs(files):
        folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        for i in range(files):
            with gzip.open(f"{folder}/{i}.csv.gz", "wt") as f:
                f.write("subject_id,gender\n" + f"{i},F\n" * 20000)
        spark.sparkContext.setJobGroup(folder, "reading headers")
        rows = read_csv_table(spark, folder, PATIENTS_SCHEMA)
        started = len(spark.sparkContext.statusTracker().getJobIdsForGroup(folder))
        spark.sparkContext.setJobGroup("", "")
        assert rows.count() == 20000 * files
        return started

    assert 0 < jobs(12) == jobs(2)
