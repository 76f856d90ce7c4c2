"""Daily transaction volumes of branches, forecast from their history.

All branches share one calendar: each weekday has its usual volume, each month
is as much above or below it as the same month a year before, and the whole
grows as it did over the last year. A branch gets its share of all past
transactions. Everything is computed from counts per branch and day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BRANCH = ("nom_agence", "ville", "region")


def daily_volumes(fact: DataFrame) -> DataFrame:
    """``(nom_agence, ville, region, jour, nb)``: transactions per branch and day."""
    branch = [F.col("nom_agence"), F.col("ville_agence").alias("ville"), F.col("region_agence").alias("region")]
    return fact.groupBy(*branch, F.col("date_transaction").alias("jour")).agg(F.count("*").alias("nb"))


def forecast_volumes(volumes: DataFrame, calendar: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """``(nom_agence, ville, region, jour, nb_prevu)`` for each branch with volumes before ``start`` and each day up to ``end``.

    ``calendar`` has one row (``date_complete``) for every day of the history, so
    that days without transactions count. Without a same month a year before,
    or a whole year of history, that part of the forecast is left out.
    """
    history = volumes.where(F.col("jour") < F.lit(start))
    per_day = history.groupBy("jour").agg(F.sum("nb").alias("nb"))
    days = calendar.where(F.col("date_complete") < F.lit(start)).select(F.col("date_complete").alias("jour"))
    days = days.join(per_day, "jour", "left").select("jour", F.weekday("jour").alias("weekday"), F.coalesce("nb", F.lit(0)).alias("nb"))
    weekdays = days.groupBy("weekday").agg(F.avg("nb").alias("usual"))
    days = days.join(weekdays, "weekday")

    # A level is the volume of some days as a multiple of what is usual on their weekdays.
    level = F.try_divide(F.sum("nb"), F.sum("usual"))
    months = days.groupBy(F.trunc("jour", "month").alias("month")).agg(level.alias("level"))
    first, total = days.agg(F.min("jour"), F.sum("nb")).first()
    growth = 1.0
    if total:
        # The same part of two successive years.
        later = F.col("jour") >= F.add_months(F.lit(first), 12)
        earlier = F.col("jour") < F.add_months(F.lit(start), -12)
        of = lambda part: F.try_divide(F.sum(F.when(part, F.col("nb"))), F.sum(F.when(part, F.col("usual"))))
        growth = days.agg(F.coalesce(F.try_divide(of(later), of(earlier)), F.lit(1.0))).scalar()

    branches = history.groupBy(*BRANCH).agg((F.sum("nb") / F.lit(total or 1)).alias("share"))
    return (
        branches.withColumn("jour", F.explode(F.sequence(F.lit(start), F.lit(end))))
        .withColumn("weekday", F.weekday("jour"))
        .withColumn("month", F.add_months(F.trunc("jour", "month"), -12))
        .join(F.broadcast(weekdays), "weekday", "left")
        .join(F.broadcast(months), "month", "left")
        .select(
            *BRANCH,
            "jour",
            (F.col("share") * F.coalesce("usual", F.lit(0.0)) * F.coalesce(F.col("level") * F.lit(growth), F.lit(1.0))).alias("nb_prevu"),
        )
    )


def forecast_errors(forecast: DataFrame, volumes: DataFrame, start: dt.date, training_days: int) -> DataFrame:
    """One row: errors of a forecast and of the naive one, which expects a branch's mean volume every day.

    ``carres`` are squared errors summed over branches and days, ``totaux``
    absolute errors of the daily totals; the naive forecast's end in ``_naif``.
    """
    naive = volumes.where(F.col("jour") < F.lit(start)).groupBy(*BRANCH).agg((F.sum("nb") / training_days).alias("naive"))

    def by_branch(table: DataFrame, *more: str) -> DataFrame:
        """With a key of the branch's columns, which may be NULL."""
        return table.select(F.to_json(F.struct(*BRANCH)).alias("branch"), *more)

    rows = (
        by_branch(forecast, "jour", "nb_prevu")
        .join(by_branch(naive, "naive"), "branch")
        .join(by_branch(volumes, "jour", "nb"), ["branch", "jour"], "left")
        .withColumn("nb", F.coalesce("nb", F.lit(0)))
    )
    squares = lambda column: F.sum(F.pow(F.col(column) - F.col("nb"), F.lit(2.0)))
    daily = rows.groupBy("jour").agg(
        squares("nb_prevu").alias("s"), squares("naive").alias("s_naive"), *(F.sum(c).alias(c) for c in ("nb", "nb_prevu", "naive"))
    )
    return daily.agg(
        F.sum("s").alias("carres"),
        F.sum("s_naive").alias("carres_naif"),
        F.sum(F.abs(F.col("nb_prevu") - F.col("nb"))).alias("totaux"),
        F.sum(F.abs(F.col("naive") - F.col("nb"))).alias("totaux_naif"),
    )
