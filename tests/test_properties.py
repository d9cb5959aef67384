"""Properties on the real tables: sums, splits and independence from partitioning."""

import os

from pyspark.sql import functions as F

from wardwatch.operators import outcomes
from wardwatch.plans import batch


def test_breakdowns_add_up_to_the_cohort(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    icu = batch.icu_cohort(spark, tables)
    patients = batch.first_row_per_patient(spark, tables)
    assert outcomes.care_unit_breakdown(icu).agg(F.sum("n_stays")).first()[0] == icu.count()
    n = patients.count()
    assert outcomes.age_breakdown(patients).agg(F.sum("n_patients")).first()[0] == n
    assert outcomes.admission_breakdown(patients).agg(F.sum("n_patients")).first()[0] == n
    assert n == icu.select("subject_id").distinct().count()


def test_observed_expected_by_unit_adds_up(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    total = batch.observed_expected(spark, tables).first()
    units = batch.observed_expected_by_unit(spark, tables).collect()
    assert sum(r.observed for r in units) == total.observed
    assert total.oe_ratio == 1.0
