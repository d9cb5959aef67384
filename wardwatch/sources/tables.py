"""Declared schemas of the clinical tables and a Parquet loader.

Types are declared rather than inferred: inference turns the code ``0389``
into the number 389 and the gender ``F`` into a boolean.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CLINICAL_TABLES = ("patients", "admissions", "icustays", "diagnoses")

PATIENTS_SCHEMA = T.StructType(
    [
        T.StructField("subject_id", T.LongType()),
        T.StructField("gender", T.StringType()),
        T.StructField("anchor_age", T.IntegerType()),
        T.StructField("anchor_year", T.IntegerType()),
        T.StructField("dod", T.DateType()),
    ]
)

ADMISSIONS_SCHEMA = T.StructType(
    [
        T.StructField("subject_id", T.LongType()),
        T.StructField("hadm_id", T.LongType()),
        T.StructField("admittime", T.TimestampNTZType()),
        T.StructField("dischtime", T.TimestampNTZType()),
        T.StructField("deathtime", T.TimestampNTZType()),
        T.StructField("admission_type", T.StringType()),
        T.StructField("admit_provider_id", T.StringType()),
        T.StructField("admission_location", T.StringType()),
        T.StructField("discharge_location", T.StringType()),
        T.StructField("insurance", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("marital_status", T.StringType()),
        T.StructField("race", T.StringType()),
        T.StructField("edregtime", T.TimestampNTZType()),
        T.StructField("edouttime", T.TimestampNTZType()),
        T.StructField("hospital_expire_flag", T.IntegerType()),
    ]
)

ICUSTAYS_SCHEMA = T.StructType(
    [
        T.StructField("subject_id", T.LongType()),
        T.StructField("hadm_id", T.LongType()),
        T.StructField("stay_id", T.LongType()),
        T.StructField("first_careunit", T.StringType()),
        T.StructField("last_careunit", T.StringType()),
        T.StructField("intime", T.TimestampNTZType()),
        T.StructField("outtime", T.TimestampNTZType()),
        T.StructField("los", T.DoubleType()),
    ]
)

DIAGNOSES_SCHEMA = T.StructType(
    [
        T.StructField("subject_id", T.LongType()),
        T.StructField("hadm_id", T.LongType()),
        T.StructField("seq_num", T.IntegerType()),
        T.StructField("icd_code", T.StringType()),
        T.StructField("icd_version", T.IntegerType()),
    ]
)

AUDIT_NOTES_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("variable", T.StringType()),
        T.StructField("interpretation", T.StringType()),
    ]
)

SCHEMAS = {
    "patients": PATIENTS_SCHEMA,
    "admissions": ADMISSIONS_SCHEMA,
    "icustays": ICUSTAYS_SCHEMA,
    "diagnoses": DIAGNOSES_SCHEMA,
    "audit_notes": AUDIT_NOTES_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one clinical table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_tables(spark: SparkSession, tables_dir: str, names=CLINICAL_TABLES) -> dict[str, DataFrame]:
    return {name: read_table(spark, tables_dir, name) for name in names}
