"""Analytics jobs on the smallest tables, each against a brute-force computation."""

import datetime as dt
import math
from collections import defaultdict
from decimal import Decimal

import pytest

from comptoir import jobs
from comptoir.plans import history
from comptoir.plans.pipeline import Pipeline
from comptoir.schemas import TRANSACTION_COLUMNS


@pytest.fixture(scope="module")
def fact(spark, sf_small):
    return [r.asDict() for r in Pipeline.from_folder(spark, sf_small).fact_rows.collect()]


@pytest.fixture(scope="module")
def clients(spark, sf_small):
    return {r.client_id: r.asDict() for r in Pipeline.from_folder(spark, sf_small).clean_clients.collect()}


def test_rolling_30d(spark, sf_small, fact):
    got = {r.transaction_id: (r.nb_30j, r.montant_30j) for r in jobs.client_rolling_30d(spark, sf_small).collect()}
    by_client = defaultdict(list)
    for r in fact:
        by_client[r["client_id"]].append(r)
    for r in fact:
        window = [x for x in by_client[r["client_id"]]
                  if r["date_transaction"] - dt.timedelta(days=29) <= x["date_transaction"] <= r["date_transaction"]]
        assert got[r["transaction_id"]] == (len(window), sum(x["montant"] for x in window))


def test_approximate_counts(spark, sf_small, fact):
    exact = defaultdict(set)
    for r in fact:
        exact[(r["region_agence"], r["nom_agence"])].add(r["client_id"])
    for r in jobs.approx_distinct_clients_by_branch(spark, sf_small).collect():
        n = len(exact[(r.region, r.nom_agence)])
        assert abs(r.nb_clients_estime - n) <= (1 if n <= 100 else 0.05 * n)
    daily = defaultdict(set)
    for r in fact:
        daily[r["date_transaction"]].add(r["client_id"])
    for r in jobs.approx_daily_distinct_clients(spark, sf_small).where("grain = 'jour'").collect():
        n = len(daily[r.periode])
        assert abs(r.nb_clients_estime - n) <= max(1, 0.05 * n)


def test_quantiles(spark, sf_small, fact, clients):
    amounts = defaultdict(list)
    for r in fact:
        amounts[clients[r["client_id"]]["segment"]].append(float(r["montant"]))
    for r in jobs.approx_amount_quantiles_by_segment(spark, sf_small).collect():
        values = sorted(amounts[r.segment])
        n = len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            exact = values[max(0, math.ceil(q * n) - 1)]
            slack = max(1, int(0.005 * n))
            i = values.index(exact)
            lo, hi = values[max(0, i - slack)], values[min(n - 1, i + slack)]
            assert lo <= v <= hi or abs(v - exact) <= 0.05 * exact


def test_heavy_hitters(spark, sf_small, fact):
    counts = defaultdict(int)
    for r in fact:
        counts[r["client_id"]] += 1
    got = {r.client_id for r in jobs.heavy_hitter_clients(spark, sf_small).collect()}
    assert got == {c for c, n in counts.items() if n >= 0.01 * len(fact)}


def test_concentration(spark, sf_small, fact):
    totals = defaultdict(Decimal)
    for r in fact:
        totals[r["client_id"]] += r["montant"]
    ranked = sorted(totals.items(), key=lambda kv: (-kv[1], kv[0]))
    k = math.ceil(0.01 * len(ranked))
    row = jobs.amount_concentration(spark, sf_small).first()
    everything = sum(totals.values())
    assert (row.nb_clients, row.nb_clients_top, row.client_premier) == (len(ranked), k, ranked[0][0])
    assert row.part_top_pct == (100 * sum(v for _, v in ranked[:k]) / everything).quantize(Decimal("0.01"))


def test_cube_levels_add_up(spark, sf_small, fact):
    rows = jobs.monthly_segment_cube(spark, sf_small).collect()
    by_level = defaultdict(int)
    for r in rows:
        by_level[r.niveau] += r.nb_transactions
    assert by_level[0] == by_level[1] == by_level[2] == by_level[3] == len(fact)


def test_late_arrivals_median(spark, sf_small, fact):
    delays = defaultdict(list)
    for r in fact:
        d = r["date_transaction"]
        delays[(d.year, d.month)].append((r["recu_le"].date() - d).days)
    for r in jobs.late_arrivals(spark, sf_small).collect():
        ds = sorted(delays[(r.annee, r.mois)])
        assert r.nb_transactions == len(ds) and r.delai_max_jours == ds[-1]
        assert r.delai_median_jours == ds[math.ceil(len(ds) / 2) - 1]
        assert r.nb_en_retard == sum(1 for x in ds if x > 7)


def test_cohorts_start_full(spark, sf_small):
    for r in jobs.cohort_retention(spark, sf_small).where("decalage = 0").collect():
        assert r.taux_pct == Decimal("100.00") and r.nb_actifs == r.taille_cohorte


def test_history_periods_chain(spark, sf_small):
    rows = sorted(jobs.client_history(spark, sf_small).collect(), key=lambda r: (r.client_id, r.valid_from))
    for a, b in zip(rows, rows[1:]):
        if a.client_id == b.client_id:
            assert a.valid_to == b.valid_from and not a.est_courant
        else:
            assert a.valid_to is None and a.est_courant


def test_daily_calendar_is_complete(spark, sf_small, fact):
    rows = jobs.daily_calendar_totals(spark, sf_small).collect()
    assert len(rows) == 731 and sum(r.nb_transactions for r in rows) == len(fact)


def test_file_reconciliation_law(spark, sf_small):
    for r in jobs.file_reconciliation(spark, sf_small).collect():
        assert r.lignes_recues == r.lignes_quarantaine + r.lignes_rejetees + r.lignes_fait


def close(share, part, whole):
    """``share`` is 100 * part / whole, rounded to two places."""
    return abs(float(share) - 100 * float(part) / float(whole)) <= 0.0051


def grouped(rows, *columns, key=None):
    groups = defaultdict(list)
    for r in rows:
        groups[tuple(r[c] for c in columns) + (key(r) if key else ())].append(r)
    return groups


def month(r):
    return r["date_transaction"].year, r["date_transaction"].month


BRANCH = ("nom_agence", "ville_agence", "region_agence")


def test_branch_months(spark, sf_small, fact):
    months = grouped(fact, *BRANCH, key=month)
    rows = jobs.failure_rate_by_branch_month(spark, sf_small).collect()
    assert len(rows) == len(months)
    for r in rows:
        group = months[(r.nom_agence, r.ville, r.region, r.annee, r.mois)]
        failed = sum(x["statut"] == "Echouee" for x in group)
        assert (r.total, r.nb_echecs) == (len(group), failed) and close(r.taux_echec_pct, failed, len(group))
        assert r.nb_en_cours == sum(x["statut"] == "En cours" for x in group)

    rows = jobs.branch_monthly_growth(spark, sf_small).collect()
    assert len(rows) == len(months)
    for r in rows:
        branch = (r.nom_agence, r.ville, r.region)
        total = sum(x["montant"] for x in months[(*branch, r.annee, r.mois)])
        before = months.get((*branch, r.annee, r.mois - 1) if r.mois > 1 else (*branch, r.annee - 1, 12))
        assert r.montant_total == total
        if before is None:
            assert r.montant_mois_precedent is None and r.croissance_pct is None
        else:
            previous = sum(x["montant"] for x in before)
            assert r.montant_mois_precedent == previous and close(r.croissance_pct, total - previous, previous)


def test_fee_revenue(spark, sf_small, fact):
    groups = grouped(fact, "type_transaction", "canal", key=lambda r: (r["date_transaction"].year,))
    rows = jobs.fee_revenue_by_type(spark, sf_small).collect()
    assert len(rows) == len(groups)
    for r in rows:
        fees = [x["frais"] for x in groups[(r.type_transaction, r.canal, r.annee)]]
        assert (r.nb_transactions, r.frais_total) == (len(fees), sum(fees))
        assert (r.nb_frais_negatifs, r.nb_sans_frais) == (sum(x < 0 for x in fees), sum(x == 0 for x in fees))


def test_inactive_clients(spark, sf_small, fact, clients):
    as_of = dt.date(2025, 6, 30)
    last = defaultdict(lambda: None)
    for r in sorted(fact, key=lambda r: r["date_transaction"]):
        if r["date_transaction"] <= as_of:
            last[r["client_id"]] = r["date_transaction"]
    expected = {c: last[c] for c in clients if last[c] is None or (as_of - last[c]).days >= 90}
    rows = jobs.inactive_clients(spark, sf_small, as_of=as_of).collect()
    assert {r.client_id: r.derniere_date for r in rows} == expected and len(rows) == len(expected)
    assert all(r.jours_inactivite == (r.derniere_date and (as_of - r.derniere_date).days) for r in rows)


def test_channel_mix_adds_up(spark, sf_small, fact, clients):
    rows = jobs.channel_mix_by_age_band(spark, sf_small).collect()
    dated = [r for r in fact if clients[r["client_id"]]["date_naissance"]]
    for (canal,), group in grouped(dated, "canal").items():
        mine = [r for r in rows if r.canal == canal]
        assert sum(r.nb_transactions for r in mine) == len(group)
        assert sum(r.montant_total for r in mine) == sum(x["montant"] for x in group)
    for (band,), group in grouped([r.asDict() for r in rows], "tranche_age").items():
        total = sum(x["nb_transactions"] for x in group)
        assert all(close(x["pourcentage_tranche"], x["nb_transactions"], total) for x in group)


def test_registered_branches(spark, sf_small, fact):
    registry = spark.read.parquet(f"{sf_small}/branch_registry.parquet").collect()
    branches = grouped(fact, *BRANCH)
    rows = {r.code_agence: r for r in jobs.branch_scorecard(spark, sf_small).collect()}
    assert len(rows) == len(registry)
    for b in registry:
        group, r = branches.get((b.nom_agence, b.ville, b.region), []), rows[b.code_agence]
        assert (r.nb_transactions, r.montant_total) == (len(group), sum(x["montant"] for x in group))
        assert r.nb_clients == len({x["client_id"] for x in group})
        assert r.nb_echecs == sum(x["statut"] == "Echouee" for x in group)

    codes = {(b.nom_agence, b.ville, b.region): b.code_agence for b in registry}
    clean = Pipeline.from_folder(spark, sf_small).clean_transactions.select(*BRANCH).collect()
    counts = {k: len(v) for k, v in grouped(clean, *BRANCH).items()}
    rows = jobs.branch_registry_conformance(spark, sf_small).collect()
    assert {(r.nom_agence, r.ville, r.region): r.nb_transactions for r in rows} == counts
    assert all(r.code_agence == codes.get((r.nom_agence, r.ville, r.region)) for r in rows)


def test_transaction_versions(spark):
    def row(number, amount, day):
        values = {c: None for c in TRANSACTION_COLUMNS} | {"transaction_id": number, "montant": amount}
        return (*values.values(), dt.datetime(2024, 1, day))

    schema = ", ".join(f"{c} string" for c in TRANSACTION_COLUMNS) + ", recu_le timestamp_ntz"
    rows = [row("1", "5", 1), row("1", "5", 3), row("01", "5", 2), row("2", None, 1), row("2", "7", 2), row("3", "1", 1)]
    rows += [row("x", "1", 1), row("x", "2", 1), row("4", None, 1), row("4", None, 1)]
    got = history.transaction_versions(spark.createDataFrame(rows, schema)).collect()
    day = lambda n: dt.datetime(2024, 1, n)
    assert sorted(tuple(r) for r in got) == [
        (1, 3, 2, day(1), day(3), False),
        (2, 2, 2, day(1), day(2), True),
        (4, 2, 1, day(1), day(1), False),
    ]


def test_segment_moves(spark, sf_small):
    periods = grouped([r.asDict() for r in jobs.client_history(spark, sf_small).collect()], "client_id")
    moves = defaultdict(list)
    for (client,), rows in periods.items():
        rows.sort(key=lambda r: r["valid_from"])
        for a, b in zip(rows, rows[1:]):
            if a["segment"] != b["segment"]:
                moves[(a["segment"], b["segment"])].append(client)
    rows = jobs.segment_migration(spark, sf_small).collect()
    got = {(r.segment_avant, r.segment_apres): (r.nb_changements, r.nb_clients) for r in rows}
    assert got == {k: (len(v), len(set(v))) for k, v in moves.items()}


def test_stratified_sample(spark, sf_small, fact):
    strata = grouped(fact, "canal", "type_transaction")
    limit = sorted(len(g) for g in strata.values())[len(strata) // 2]
    rows = jobs.stratified_transaction_sample(spark, sf_small, fraction=0.3, minimum=limit).collect()
    sample = grouped([r.asDict() for r in rows], "canal", "type_transaction")
    for stratum, group in strata.items():
        kept = sample[stratum]
        assert all(r["taille_strate"] == len(group) for r in kept)
        assert {r["transaction_id"] for r in kept} <= {r["transaction_id"] for r in group}
        assert len(kept) == len(group) if len(group) <= limit else len(kept) < len(group)


def test_amount_anomalies(spark, sf_small, fact):
    middle = lambda values: sorted(values)[math.ceil(len(values) / 2) - 1]
    own = grouped(fact, "client_id")
    rows = {r.transaction_id: r for r in jobs.amount_anomaly_scores(spark, sf_small).collect()}
    assert len(rows) == len(fact)
    for r in fact:
        got, group = rows[r["transaction_id"]], own[(r["client_id"],)]
        few = len(group) < 5
        group = fact if few else group
        if few and r["transaction_id"] % 20:
            continue
        alike = sum(x["canal"] == r["canal"] for x in group) / len(group)
        same_day = sum(x["date_transaction"].weekday() == r["date_transaction"].weekday() for x in group) / len(group)
        assert abs(got.score_canal - (1 - alike)) < 1e-4 and abs(got.score_jour - (1 - same_day)) < 1e-4
        if not few:
            logs = [math.log1p(x["montant"]) for x in group]
            usual = middle(logs)
            spread = max(1.4826 * middle([abs(x - usual) for x in logs]), 0.05)
            assert abs(got.score_montant - abs(math.log1p(r["montant"]) - usual) / spread) < 1e-3
