"""A seven-client, ten-transaction fixture whose every outcome is worked out by hand.

The names, e-mails and phone numbers are made up for the test.
"""

import datetime as dt
from decimal import Decimal

import pytest

from comptoir.plans import cleaning, reports, star
from comptoir.plans.pipeline import Pipeline

CLIENTS = [
    ("2", " DUPONT ", "jean-pierre", "1980-06-15", "M", " JP@Example.FR ", " 0102 ", "saint-étienne", " Premium"),
    ("10", "dupont", "JEAN-PIERRE", "1980-06-15", "Homme", "other@example.fr", "0103", "Lyon", "Senior"),
    ("3", "d'arc", "élodie", None, "Female", "elodie@", "0104", "PARIS", "Etudiant"),
    ("4", "D'ARC", "Élodie", "15/06/1990", "F", None, "0105", "Paris", "Senior"),
    ("5", "Martin", "Anne", "2001-01-01", None, "a@b", "0106", "Nice", "Etudiant"),
    ("6", "Petit", "Luc", "2010-03-01", " M", "luc@example.fr", "0107", "Lille", "Particulier"),
    (None, "Sans", "Id", "1970-01-01", "H", "x@example.fr", "0108", "Lille", "Senior"),
]
TRANSACTIONS = [
    ("1", "2", " Agence A ", "Paris", "IDF", "2024-01-01", "Virement", "100.00", "Mobile", "Effectuee", "1.50"),
    ("2", "2", "Agence A", "Paris", "IDF", "2024-01-06", "Retrait", "-0.40", "GAB", "Echouee", None),
    ("3", "003", "Agence B", "Lyon", "ARA", "2024-02-29", "Depot", "10.005", "Guichet", "Effectuee", "0.25"),
    ("4", "5", "Agence B", "Lyon", "ARA", "2025-12-31", "Virement", "90.39", "Mobile", "En cours", "2.00"),
    ("5", "6", "Agence C", "Nice", "PACA", "2025-06-15", "Retrait", "50.01", "GAB", "Effectuee", "0.00"),
    ("6", "10", "Agence A", "Paris", "IDF", "2024-03-01", "Depot", "70.00", "Guichet", "Effectuee", "1.00"),
    ("7", "9001", "Agence A", "Paris", "IDF", "2024-03-02", "Depot", "80.00", "Guichet", "Effectuee", "1.00"),
    ("8", "2", "Agence A", "Paris", "IDF", "2025-13-45", "Depot", "90.00", "Guichet", "Effectuee", "1.00"),
    ("9", "2", "Agence A", "Paris", "IDF", "2024-03-03", "Depot", None, "Guichet", "Effectuee", "1.00"),
    ("10", "2", "Agence D", "Lille", "HDF", "2023-12-31", "Depot", "20.00", "Guichet", "Effectuee", "1.00"),
]
ARRIVAL = dt.datetime(2026, 1, 2, 3, 0)
C_SCHEMA = ", ".join(f"{c} string" for c in ["client_id", "nom", "prenom", "date_naissance", "genre", "email", "telephone", "ville", "segment"])
T_SCHEMA = ", ".join(
    f"{c} string"
    for c in ["transaction_id", "client_id", "nom_agence", "ville_agence", "region_agence", "date_transaction",
              "type_transaction", "montant", "canal", "statut", "frais"]
)


@pytest.fixture(scope="module")
def pipe(spark):
    c = spark.createDataFrame([r + ("clients.csv", ARRIVAL) for r in CLIENTS], C_SCHEMA + ", fichier string, recu_le timestamp_ntz")
    t = spark.createDataFrame([r + ("transactions.csv", ARRIVAL) for r in TRANSACTIONS], T_SCHEMA + ", fichier string, recu_le timestamp_ntz")
    return Pipeline(spark, c, t)


def test_clean_clients(pipe):
    rows = {r.client_id: r for r in pipe.clean_clients.collect()}
    assert sorted(rows) == [2, 3, 5, 6]
    assert tuple(rows[2])[1:] == ("Dupont", "Jean-Pierre", dt.date(1980, 6, 15), "Homme", "jp@example.fr", "0102", "Saint-Étienne", "Premium")
    assert tuple(rows[3])[1:] == ("D'Arc", "Élodie", None, "Femme", None, "0104", "Paris", "Etudiant")
    assert rows[5].email is None and rows[5].genre is None and rows[6].genre is None


def test_rejects_and_fact(pipe):
    reasons = {r.transaction_id: r.motif for r in cleaning.rejected_transactions(pipe.classified_transactions).collect()}
    assert reasons == {"6": "duplicate_client", "7": "orphan_client", "8": "invalid_date", "9": "missing_amount", "10": "out_of_calendar"}
    branches = star.dim_agence(star.distinct_branches(pipe.clean_transactions))
    assert [tuple(r) for r in branches.orderBy("agence_id").collect()] == [
        (1, "Agence A", "Paris", "IDF"), (2, "Agence B", "Lyon", "ARA"), (3, "Agence C", "Nice", "PACA"), (4, "Agence D", "Lille", "HDF")
    ]
    fact = star.fact_transactions(pipe.clean_transactions, branches).orderBy("transaction_id").collect()
    assert [(r.transaction_id, r.date_id, r.montant) for r in fact] == [
        (1, 1, Decimal("100.00")), (2, 6, Decimal("0.40")), (3, 60, Decimal("10.01")), (4, 731, Decimal("90.39")), (5, 532, Decimal("50.01"))
    ]


def test_reports(pipe):
    f, c = pipe.fact_rows, pipe.clean_clients
    assert [tuple(r) for r in reports.segment_totals(f, c).collect()] == [
        ("Etudiant", 2, Decimal("100.40"), Decimal("50.20"), Decimal("2.25")),
        ("Premium", 2, Decimal("100.40"), Decimal("50.20"), Decimal("1.50")),
        ("Particulier", 1, Decimal("50.01"), Decimal("50.01"), Decimal("0.00")),
    ]
    assert [tuple(r) for r in reports.type_channel_share(f).collect()][:2] == [
        ("Retrait", "GAB", 2, Decimal("50.41"), Decimal("40.00")),
        ("Virement", "Mobile", 2, Decimal("190.39"), Decimal("40.00")),
    ]
    assert [r.client_id for r in reports.top_clients(f, c).collect()] == [2, 5, 6, 3]
    assert [tuple(r) for r in reports.weekday_vs_weekend(f).collect()] == [
        ("Semaine", 3, Decimal("200.40"), Decimal("66.80")), ("Weekend", 2, Decimal("50.41"), Decimal("25.21"))
    ]
    assert [tuple(r) for r in reports.failure_rate_by_channel(f).collect()] == [
        ("GAB", 2, 1, Decimal("50.00")), ("Guichet", 1, 0, Decimal("0.00")), ("Mobile", 2, 0, Decimal("0.00"))
    ]
    assert [tuple(r) for r in reports.age_bands(f, c, dt.date(2026, 1, 1)).collect()] == [
        ("18-24", 1, Decimal("50.01"), Decimal("50.01")),
        ("25-34", 1, Decimal("90.39"), Decimal("90.39")),
        ("35-49", 2, Decimal("50.20"), Decimal("100.40")),
    ]
    assert [tuple(r) for r in reports.branch_ranking(f).collect()] == [
        ("Agence A", "IDF", Decimal("100.40"), 2, 1, 1),
        ("Agence B", "ARA", Decimal("100.40"), 2, 1, 1),
        ("Agence C", "PACA", Decimal("50.01"), 1, 3, 3),
    ]
