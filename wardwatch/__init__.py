"""wardwatch: clinical-audit data work as Spark DataFrame operators.

The package profiles hospital extracts (patients, admissions, ICU stays and
coded diagnoses), checks their quality, keeps a severity-rated discrepancy
log, builds cohorts from diagnosis codes, breaks down mortality and length
of stay, and fits a logistic death-risk model.  Every step is a function of
DataFrames that Spark plans and runs; nothing collects patient rows to the
driver.
"""

__version__ = "0.1.0"
