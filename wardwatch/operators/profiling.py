"""Profiling: shape, preview, structure, column summaries, value counts and lookups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardwatch.functions.expressions import named
from wardwatch.operators.ordering import exact_quantiles

QUARTILES = (0.25, 0.5, 0.75)
QUARTILE_NAMES = ("q1", "median", "q3")
SUMMARY_COLUMNS = ("table_name", "column_name", "kind", "n_missing", "min_value", "q1", "median", "mean", "q3", "max_value")

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
_TIME = (T.TimestampType, T.TimestampNTZType, T.DateType)


def column_kind(dtype: T.DataType) -> str:
    if isinstance(dtype, _NUMERIC):
        return "numeric"
    if isinstance(dtype, _TIME):
        return "time"
    return "text"


def as_number(col: str, dtype: T.DataType) -> Column:
    """A numeric or time column as a double: seconds (timestamps) or days (dates) since 1970-01-01.

    Timestamps are measured on their stored wall-clock value, whatever the
    session zone.
    """
    c = named(col)
    if isinstance(dtype, T.DateType):
        return F.unix_date(c).cast("double")
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
        return F.timestamp_diff("MICROSECOND", epoch, c.cast("timestamp_ntz")).cast("double") / F.lit(1e6)
    return c.cast("double")


def table_shape(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows and columns of each table."""
    out = None
    for name, df in tables.items():
        part = df.agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("n_rows"),
            F.lit(len(df.columns)).cast("int").alias("n_cols"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def table_preview(df: DataFrame, order_by: Sequence[str], n: int = 6) -> DataFrame:
    """The first ``n`` rows in the given order, ascending with nulls last.

    Spark plans this as a per-partition top-n followed by a merge of n rows
    per partition, never a full sort.
    """
    return df.orderBy(*[F.asc_nulls_last(c) for c in order_by]).limit(n)


def table_structure(tables: Mapping[str, DataFrame], n_values: int = 3) -> DataFrame:
    """Each column's position, Spark SQL type and a few leading values (nulls as NA)."""
    out = None
    for name, df in tables.items():
        fields = df.schema.fields
        head = df.limit(n_values).select(
            *[F.coalesce(named(f.name).cast("string"), F.lit("NA")).alias(f"__v{i}") for i, f in enumerate(fields)]
        )
        joined = head.agg(*[F.concat_ws(", ", F.collect_list(f"__v{i}")).alias(f"__v{i}") for i in range(len(fields))])
        stacked = [
            x
            for i, f in enumerate(fields)
            for x in (F.lit(f.name), F.lit(i + 1), F.lit(f.dataType.simpleString()), F.col(f"__v{i}"))
        ]
        part = joined.select(
            F.lit(name).alias("table_name"),
            F.stack(F.lit(len(fields)), *stacked).alias("column_name", "position", "data_type", "first_values"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def column_summary(tables: Mapping[str, DataFrame], approx_accuracy: int | None = None) -> DataFrame:
    """Missing count and, for numbers and times, min, quartiles, mean and max of every column.

    One aggregation per table gives the exact counts, minima, means and
    maxima.  Quartiles are exact by default (distributed running counts over
    the unpivoted values); with ``approx_accuracy`` they come from
    ``percentile_approx`` inside the same single pass.
    """
    stats, longs = [], []
    for name, df in tables.items():
        fields = df.schema.fields
        aggs = []
        for i, f in enumerate(fields):
            aggs.append(F.count_if(named(f.name).isNull()).alias(f"__m{i}"))
            if column_kind(f.dataType) != "text":
                v = as_number(f.name, f.dataType)
                aggs += [F.min(v).alias(f"__min{i}"), F.avg(v).alias(f"__avg{i}"), F.max(v).alias(f"__max{i}")]
                if approx_accuracy:
                    aggs.append(F.percentile_approx(v, list(QUARTILES), approx_accuracy).alias(f"__q{i}"))
        row = df.agg(*aggs)
        parts = []
        for i, f in enumerate(fields):
            kind = column_kind(f.dataType)
            low = mean = high = none = F.lit(None).cast("double")
            quartiles = [none] * 3
            if kind != "text":
                low, mean, high = (F.col(f"__{x}{i}") for x in ("min", "avg", "max"))
                if approx_accuracy:
                    quartiles = [F.col(f"__q{i}")[k] for k in range(3)]
            q1, median, q3 = quartiles
            parts += [F.lit(f.name), F.lit(kind), F.col(f"__m{i}"), low, q1, median, mean, q3, high]
        stats.append(
            row.select(
                F.lit(name).alias("table_name"),
                F.stack(F.lit(len(fields)), *parts).alias(
                    "column_name", "kind", "n_missing", "min_value", "q1", "median", "mean", "q3", "max_value"
                ),
            )
        )
        numeric_fields = [f for f in fields if column_kind(f.dataType) != "text"]
        if numeric_fields and not approx_accuracy:
            long = df.select(
                F.lit(name).alias("table_name"),
                F.explode(
                    F.array(
                        *[
                            F.struct(F.lit(f.name).alias("column_name"), as_number(f.name, f.dataType).alias("value"))
                            for f in numeric_fields
                        ]
                    )
                ).alias("__cv"),
            ).select("table_name", "__cv.column_name", "__cv.value")
            longs.append(long)
    out = stats[0]
    for s in stats[1:]:
        out = out.unionByName(s)
    out = out.withColumn("n_missing", F.col("n_missing").cast("bigint"))
    if not approx_accuracy and longs:
        long = longs[0]
        for other in longs[1:]:
            long = long.unionByName(other)
        quart = exact_quantiles(long, ["table_name", "column_name"], "value", QUARTILES, QUARTILE_NAMES)
        out = out.drop(*QUARTILE_NAMES).join(quart, ["table_name", "column_name"], "left")
    return out.select(*SUMMARY_COLUMNS)


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per distinct non-null value, ascending by value."""
    return df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n")).orderBy(column)


def outcome_status(admissions: DataFrame) -> DataFrame:
    """Whether each admission ended in death or discharge, as a status and a sentence."""
    flag = F.col("hospital_expire_flag")
    status = F.when(flag == 1, F.lit("died in hospital")).when(flag.isNotNull(), F.lit("survived to hospital discharge"))
    return admissions.select(
        "subject_id",
        "hadm_id",
        status.alias("status"),
        F.concat(F.lit("Patient "), F.col("subject_id").cast("string"), F.lit(" "), status).alias("message"),
    )
