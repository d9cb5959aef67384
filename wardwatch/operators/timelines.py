"""One patient's admissions and stays held against each other in time.

Spans are matched to moments by patient and month: a span stands in every month
that it touches and a moment in one, so each pair meets once.  A patient with
very many records is so split by month instead of being held against themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardwatch.functions.expressions import hours_between

MONTH_DAYS = 30
TOLERANCE_HOURS = 6


def _month(moment: Column) -> Column:
    """Number of the 30-day period that holds ``moment``."""
    return F.floor(F.unix_date(moment.cast("date")) / MONTH_DAYS)


def _months(start: Column, end: Column) -> Column:
    """Every 30-day period from ``start`` to ``end``, which must not be before it."""
    return F.explode(F.sequence(_month(start), _month(end)))


def conflicting_admissions(admissions: DataFrame) -> DataFrame:
    """Pairs of admissions of one patient that can't both be true.

    Either they overlap in time or the later one begins after a death in the
    earlier one.  ``admissions`` holds one row per ``hadm_id``; of equal admission
    times the smaller id is the earlier.  Without a discharge time there is no
    overlap, and admissions that only touch don't overlap either.
    """
    fields = ["hadm_id", "admittime", "dischtime"]
    earlier = admissions.select("subject_id", *fields, "deathtime")
    later = admissions.select("subject_id", *[F.col(c).alias(f"later_{c}") for c in fields])
    in_order = F.struct("admittime", "hadm_id") < F.struct("later_admittime", "later_hadm_id")
    after_death = F.coalesce(F.col("deathtime") < F.col("later_admittime"), F.lit(False))
    overlap = hours_between(F.least("dischtime", "later_dischtime"), "later_admittime")
    overlaps = F.col("dischtime").isNotNull() & F.col("later_dischtime").isNotNull() & (overlap > 0)

    spans = earlier.where("dischtime > admittime").withColumn("month", _months(F.col("admittime"), F.col("dischtime")))
    starts = later.where("later_dischtime > later_admittime").withColumn("month", _month(F.col("later_admittime")))
    at_once = spans.join(starts, ["subject_id", "month"]).where(in_order & overlaps)
    died = earlier.where(F.col("deathtime").isNotNull()).join(later, "subject_id")
    died = died.where(in_order & after_death & ~F.coalesce(overlaps, F.lit(False)))
    pair = ["subject_id", "hadm_id", "later_hadm_id"]
    return at_once.select(*pair, overlap.alias("overlap_hours"), after_death.alias("after_death")).union(
        died.select(*pair, F.lit(None).cast("double"), F.lit(True))
    )


def linked_stays(icustays: DataFrame, admissions: DataFrame, tolerance_hours: int = TOLERANCE_HOURS) -> DataFrame:
    """``icustays`` with the admission that each stay belongs to, and how it was found.

    ``link`` is ``given`` where the stay names an admission of its patient.  Other
    stays are linked by time: ``repaired`` if they began during exactly one
    admission of the patient (or up to ``tolerance_hours`` before it),
    ``ambiguous`` if during several, else ``none``.
    """
    own = ["subject_id", "hadm_id"]
    known = admissions.select(*own).distinct()
    moments = icustays.join(known, own, "left_anti").select("subject_id", "intime").distinct()
    opens = F.col("admittime") - F.make_dt_interval(hours=F.lit(tolerance_hours))
    spans = admissions.select("subject_id", F.col("hadm_id").alias("candidate"), opens.alias("opens"), "dischtime").distinct()
    spans = spans.where("dischtime >= opens").withColumn("month", _months(F.col("opens"), F.col("dischtime")))
    found = (
        moments.withColumn("month", _month(F.col("intime")))
        .join(spans, ["subject_id", "month"])
        .where("intime between opens and dischtime")
        .groupBy("subject_id", "intime")
        .agg(F.min("candidate").alias("lowest"), F.max("candidate").alias("highest"))
    )
    marked = icustays.join(known.withColumn("given", F.lit(True)), own, "left").join(found, ["subject_id", "intime"], "left")
    link = (
        F.when(F.col("given"), "given")
        .when(F.col("lowest").isNull(), "none")
        .when(F.col("lowest") == F.col("highest"), "repaired")
        .otherwise("ambiguous")
    )
    return marked.withColumn("link", link).select(
        *icustays.columns, "link",
        F.when(F.col("link") == "given", F.col("hadm_id")).when(F.col("link") == "repaired", F.col("lowest")).alias("linked_hadm_id"),
    )
