"""The most frequent rows of a large table of counts, found without sorting it or sending candidates of every task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEVELS_PER_DOUBLING = 8


def most_frequent(counts: DataFrame, size: int) -> DataFrame:
    """At most ``size`` rows of the staged ``counts``: those with ``n`` from some value up.

    A histogram of a few hundred levels, all that reaches the driver, tells where to
    cut.  Levels are kept or left whole, so somewhat fewer rows can be found.
    """
    level = F.floor(F.log2("n") * LEVELS_PER_DOUBLING)
    least, room = None, size
    for row in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        if row["count"] > room:
            break
        least, room = row["level"], room - row["count"]
    return counts.where(F.lit(False) if least is None else level >= least)
