"""Forecast branch volumes against plain loops, and against what then happened."""

import datetime as dt
from collections import Counter

import pytest

from comptoir import jobs
from comptoir.plans import forecast, star
from comptoir.plans.pipeline import Pipeline

START, END, FIRST = dt.date(2025, 10, 1), dt.date(2025, 12, 31), dt.date(2024, 1, 1)


def test_beats_the_naive_forecast_and_matches_plain_loops(spark, sf_mid):
    rows = forecast.daily_volumes(Pipeline.from_folder(spark, sf_mid).fact_rows).collect()
    volumes = {(r.nom_agence, r.ville, r.region, r.jour): r.nb for r in rows}
    got = {(r.nom_agence, r.ville, r.region, r.jour): r.nb_prevu for r in jobs.branch_volume_forecast(spark, sf_mid).collect()}

    days = [FIRST + dt.timedelta(k) for k in range((START - FIRST).days)]
    per_day, per_branch = Counter(), Counter()
    for (*branch, day), nb in volumes.items():
        if day < START:
            per_day[day] += nb
            per_branch[tuple(branch)] += nb
    usual = {w: sum(per_day[d] for d in days if d.weekday() == w) / sum(d.weekday() == w for d in days) for w in range(7)}

    def level(chosen):
        return sum(per_day[d] for d in chosen) / sum(usual[d.weekday()] for d in chosen)

    growth = level([d for d in days if d.year == 2025]) / level([d for d in days if d < dt.date(2024, 10, 1)])
    months = {m: level([d for d in days if (d.year, d.month) == (2024, m)]) for m in (10, 11, 12)}
    horizon = [START + dt.timedelta(k) for k in range(92)]
    assert horizon[-1] == END and set(got) == {(*b, d) for b in per_branch for d in horizon}
    total = sum(per_branch.values())
    for (*branch, day), nb in got.items():
        assert nb == pytest.approx(per_branch[tuple(branch)] / total * usual[day.weekday()] * months[day.month] * growth)

    assert total >= 20_000
    naive = {k: per_branch[k[:3]] / 639 for k in got}
    squares, totals = ([f(x) for x in (got, naive)] for f in (
        lambda x: sum((nb - volumes.get(k, 0)) ** 2 for k, nb in x.items()),
        lambda x: sum(abs(sum(x[(*b, d)] - volumes.get((*b, d), 0) for b in per_branch)) for d in horizon),
    ))
    assert squares[0] < squares[1] and totals[0] <= 0.8 * totals[1]
    expected, actual = (spark.createDataFrame([(*k, float(v)) for k, v in x.items()], f"nom_agence string, ville string, region string, jour date, {c} double")
                        for x, c in ((got, "nb_prevu"), (volumes, "nb")))
    errors = forecast.forecast_errors(expected, actual, START, 639).first()
    assert list(errors) == pytest.approx([*squares, *totals])


def test_short_or_empty_history(spark):
    schema = "nom_agence string, ville string, region string, jour date, nb long"
    calendar = star.dim_date(spark)
    assert forecast.forecast_volumes(spark.createDataFrame([], schema), calendar, START, END).collect() == []
    one = spark.createDataFrame([("A", None, "R", dt.date(2025, 9, 30), 91)], schema)
    rows = forecast.forecast_volumes(one, calendar, START, END).collect()
    assert len(rows) == 92 and all(r.nb_prevu >= 0 for r in rows)
