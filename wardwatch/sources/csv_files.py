"""CSV sources and sinks: raw gzipped extracts in, result files out.

Every field is read as text and then cast by header name to the declared
type, so a code such as ``0389`` keeps its zero, ``F`` stays a letter, and a
timestamp ending in ``Z`` parses (Spark's reader returns null for it when
asked to parse a zone-less timestamp directly).
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import reduce
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MISSING_TOKEN = "NA"


def _from_text(raw: Column, dtype: T.DataType) -> Column:
    """Cast trimmed text to ``dtype``; empty and ``NA`` are null, NaN becomes null."""
    s = F.trim(raw)
    s = F.when((s == F.lit("")) | (s == F.lit(MISSING_TOKEN)), F.lit(None)).otherwise(s)
    if isinstance(dtype, T.StringType):
        return s
    # NaN marks a missing number; anything else malformed fails the read loudly.
    s = F.when(F.lower(s) == F.lit("nan"), F.lit(None)).otherwise(s)
    if isinstance(dtype, T.BooleanType):
        u = F.upper(s)
        return F.when(u.isin("TRUE", "T"), F.lit(True)).when(u.isin("FALSE", "F"), F.lit(False))
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return F.regexp_replace(s, "Z$", "").cast(dtype)
    return s.cast(dtype)


def _files_by_first_line(spark: SparkSession, path: str) -> list[list[str]]:
    """Files under ``path``, those with the same first line together, in the order of these lines.

    One job reads the beginning of every file, each in a task of its own.  Files
    without a line that holds text are left out.
    """
    # A session of its own, so that the caller's settings stay as they are.
    one_task_a_file = spark.newSession()
    for setting in ("maxPartitionBytes", "openCostInBytes"):
        one_task_a_file.conf.set(f"spark.sql.files.{setting}", str(1 << 50))

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.slice(0, 1)
                return

    lines = one_task_a_file.read.text(path).select("_metadata.file_path", "value").where(F.trim("value") != "")
    files = lines.mapInArrow(first, "file_path string, value string").groupBy("value").agg(F.sort_array(F.collect_list("file_path")))
    # Listed names are URL-encoded.
    return [[unquote(name) for name in names] for _, names in sorted(files.collect())]


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType, keep_extra: bool = True) -> DataFrame:
    """Read CSV files with a header (a file, a folder or a glob) and apply ``schema`` by column name.

    Gzipped files are decompressed by Spark; a gzip file cannot be split, so
    each file is read by one task: deliver a large extract as many files.
    The rows are spread by the first shuffle that follows.  Unknown extra columns are kept as text;
    declared columns absent from the file come out null.  Files may differ in
    the order of their columns; a row with more or fewer fields than its header
    fails the read.
    """
    reader = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("encoding", "UTF-8")
        .option("mode", "FAILFAST")
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", True)
        .option("ignoreTrailingWhiteSpace", True)
        .option("escape", '"')
        .option("nullValue", None)
        .option("emptyValue", "")
    )
    by_header = _files_by_first_line(spark, path)
    if len(by_header) < 2:
        raw = reader.csv(path)
    else:
        parts = [reader.csv(files) for files in by_header]
        raw = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    declared = {f.name: f.dataType for f in schema.fields}
    cols = []
    for f in schema.fields:
        if f.name in raw.columns:
            cols.append(_from_text(F.col(f"`{f.name}`"), f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    if keep_extra:
        cols += [_from_text(F.col(f"`{c}`"), T.StringType()).alias(c) for c in raw.columns if c not in declared]
    return raw.select(*cols)


def ingest_tables(
    spark: SparkSession, sources: Mapping[str, str], schemas: Mapping[str, T.StructType], staged_dir: str
) -> DataFrame:
    """Read each raw CSV, type it, write it as Parquet under ``staged_dir`` and count it.

    Returns one row per table with the staged row and column counts, read
    from the staged files.
    """
    out = None
    for name, path in sources.items():
        typed = read_csv_table(spark, path, schemas[name])
        target = f"{staged_dir.rstrip('/')}/{name}.parquet"
        typed.write.mode("overwrite").parquet(target)
        staged = spark.read.parquet(target)
        part = staged.agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("n_rows"),
            F.lit(len(staged.columns)).cast("int").alias("n_cols"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def _to_text(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        # A text that reads like the missing token gets a backslash, which reading takes away.
        return F.when(c.rlike(rf"^\\*{MISSING_TOKEN}$"), F.concat(F.lit("\\"), c)).otherwise(c)
    if isinstance(dtype, T.BooleanType):
        return F.when(c, F.lit("TRUE")).when(~c, F.lit("FALSE"))
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        whole = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss")
        frac = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        has_frac = F.date_format(c, "SSSSSS") != F.lit("000000")
        return F.concat(F.when(has_frac, frac).otherwise(whole), F.lit("Z"))
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.cast("string")
    return c.cast("string")


def write_result_csv(df: DataFrame, path: str) -> int:
    """Overwrite ``path`` with a UTF-8 CSV with header: ISO timestamps, TRUE/FALSE, NA for null.

    Spark writes a folder of part files, one per partition, so a large
    result is written in parallel.  Empty strings are written quoted so they
    stay distinct from missing values.  Returns the number of rows written,
    counted by an observation on the write itself (successful task attempts
    only), so no second job reads the result back.
    """
    cols = [_to_text(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in df.schema.fields]
    written = Observation("rows_written")
    (
        df.select(*cols)
        .observe(written, F.count(F.lit(1)).alias("n"))
        .write.mode("overwrite")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("nullValue", MISSING_TOKEN)
        .option("emptyValue", '""')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return int(written.get["n"])


def read_result_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a result written by ``write_result_csv`` back with its declared schema."""
    raw = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("encoding", "UTF-8")
        .option("mode", "FAILFAST")
        .option("multiLine", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", MISSING_TOKEN)
        .option("emptyValue", "")
        .csv(path)
    )
    cols = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType):
            cols.append(F.regexp_replace(c, rf"^\\(\\*{MISSING_TOKEN})$", "$1").alias(f.name))
        elif isinstance(f.dataType, T.BooleanType):
            cols.append(F.when(c == "TRUE", F.lit(True)).when(c == "FALSE", F.lit(False)).alias(f.name))
        elif isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType)):
            cols.append(F.regexp_replace(c, "Z$", "").cast(f.dataType).alias(f.name))
        else:
            cols.append(c.cast(f.dataType).alias(f.name))
    return raw.select(*cols)
