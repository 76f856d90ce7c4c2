"""CSV loads, stored reports, erasure, restated months and change logs against plain computations."""

import datetime as dt
import os
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from comptoir import jobs
from comptoir.plans import analytics, erasure, history, ingest, refresh, reports
from comptoir.plans.pipeline import Pipeline
from comptoir.schemas import CLIENT_COLUMNS, TRANSACTION_COLUMNS
from comptoir.sources import exports
from comptoir.sources.csv_files import read_csv_folder
from comptoir.sources.warehouse import Warehouse


def rows(df):
    return sorted(map(repr, df.collect()))


def test_csv_files_with_their_own_headers(spark, tmp_path):
    """Made-up files: other column orders, an extra column, quotes, backslashes, line breaks and empty fields."""
    (tmp_path / "a.csv").write_bytes('x,y\r\n1,"say ""hi"", \\n"\r\n2,"two\r\nlines, é"\r\n'.encode())
    (tmp_path / "b+ 1.csv").write_bytes('﻿y,more,x\n  padded ,z,3\n,,\n"",\\N,4\n"a\r\nb\n",,5\n'.encode())
    (tmp_path / "empty.csv").write_bytes(b"")
    os.utime(tmp_path / "a.csv", (1_700_000_000, 1_700_000_000))
    found = read_csv_folder(spark, str(tmp_path), ["x", "y"])
    values = {(r.x or "", r.y or "", r.fichier) for r in found.collect()}
    assert values == {
        ("1", 'say "hi", \\n', "a.csv"),
        ("2", "two\nlines, é", "a.csv"),
        ("3", "  padded ", "b+ 1.csv"),
        ("", "", "b+ 1.csv"),
        ("4", "", "b+ 1.csv"),
        ("5", "a\r\nb\n", "b+ 1.csv"),
    }
    assert found.where("fichier = 'a.csv'").first().recu_le == dt.datetime(2023, 11, 14, 22, 13, 20)
    with pytest.raises(ValueError, match="lacks columns"):
        read_csv_folder(spark, str(tmp_path), ["x", "more"])


def test_csv_exports_replace_the_staging_tables(spark, tmp_path):
    clients, transactions = tmp_path / "clients", tmp_path / "transactions"
    for folder, columns in ((clients, CLIENT_COLUMNS), (transactions, TRANSACTION_COLUMNS)):
        folder.mkdir()
        lines = [columns, ["1"] * len(columns), ["2" * 200] + ["2"] * (len(columns) - 1)]
        (folder / "one.csv").write_text("\n".join(",".join(x) for x in lines))
    wh = Warehouse.fresh(spark, "csv-load")
    for _ in range(2):
        staged = ingest.load_csv_exports(wh, str(clients), str(transactions))
        assert [tuple(r)[:12] for r in staged.collect()] == [("1",) * 11 + ("one.csv",)]
    report = {(r.table_name, r.fichier, r.lignes_inserees, r.lignes_erreur) for r in wh.read(ingest.INGEST_REPORT).collect()}
    assert report == {("staging_clients", "one.csv", 1, 1), ("staging_transactions", "one.csv", 1, 1)}
    assert wh.read(refresh.TRANSACTION_QUARANTINE).first().colonne_fautive == "transaction_id"


def test_restated_months_equal_a_fact_built_from_what_had_arrived(spark, sf_small):
    clients, transactions = exports.client_export(spark, sf_small), exports.transaction_export(spark, sf_small)
    final = {r.transaction_id: r for r in Pipeline(spark, clients, transactions).fact_rows.collect()}
    found = {(r.annee, r.mois): r for r in jobs.monthly_restatements(spark, sf_small).collect()}
    assert len(found) == 24
    for year, month, published_at in ((2024, 3, dt.datetime(2024, 4, 6)), (2025, 12, dt.datetime(2026, 1, 6))):
        in_time = Pipeline(spark, clients, transactions.where(F.col("recu_le") < F.lit(published_at))).fact_rows
        of_month = lambda r: (r.date_transaction.year, r.date_transaction.month) == (year, month)
        before = {r.transaction_id: r.montant for r in in_time.collect() if of_month(r)}
        after = {k: r.montant for k, r in final.items() if of_month(r)}
        r = found[year, month]
        assert (r.nb_publie, r.montant_publie, r.nb_final, r.montant_final) == (len(before), sum(before.values()), len(after), sum(after.values()))
        assert r.nb_ajoutees == len(after.keys() - before.keys()) and r.nb_retirees == len(before.keys() - after.keys())
        assert r.nb_modifiees == sum(before[k] != after[k] for k in before.keys() & after.keys())


def test_each_transaction_gets_the_details_of_its_day(spark, sf_small):
    p = Pipeline.from_folder(spark, sf_small)
    periods = {}
    for r in sorted(history.client_history(p.staged_clients).collect(), key=lambda r: r.valid_from):
        periods.setdefault(r.client_id, []).append(r)
    today = {r.client_id: r.segment for r in p.dim_client.collect()}
    expected = []
    for r in p.fact_rows.collect():
        end = dt.datetime.combine(r.date_transaction, dt.time()) + dt.timedelta(days=1)
        own = [x for x in periods[r.client_id] if x.valid_from < end] or periods[r.client_id][:1]
        expected.append((r.transaction_id, r.client_id, r.date_transaction, own[-1].valid_from, own[-1].ville, own[-1].segment, today[r.client_id]))
    assert sorted(tuple(r) for r in jobs.transaction_client_versions(spark, sf_small).collect()) == sorted(expected)


def test_erased_persons_stay_away(spark, sf_small):
    wh, pipeline = Warehouse.fresh(spark, "erasure"), Pipeline.from_folder(spark, sf_small)
    layers = refresh.build_layers(pipeline, wh)
    merged = layers.classified_clients.where("motif = 'duplicate_person'").first()
    before = {r.table_name: r.nb_lignes for r in refresh.warehouse_row_counts(layers).collect()}
    others = layers.fact.where(~F.col("client_id").isin(merged.client_num, merged.client_id_retenu)).count()
    months = {p.name for p in Path(refresh.current(wh).path("fact_transactions")).glob("*/*")}
    result = {r.table_name: r for r in erasure.erase_clients(wh, [merged.client_num, 987_654_321]).collect()}
    assert all(r.nb_effacees + r.nb_restantes == before[name] for name, r in result.items())
    assert result["staging_clients"].nb_effacees >= 2 and result["dim_client"].nb_effacees == 1
    assert result["fact_transactions"].nb_restantes == others

    def held(tables):
        numbers = (merged.client_num, merged.client_id_retenu)
        staged = tables.read("staging_transactions").where(F.col("client_id").try_cast("bigint").isin(*numbers))
        classified = tables.read(refresh.TRANSACTION_CLASSIFICATION).where(F.col("cid").isin(*numbers))
        return staged.count() + classified.count() + tables.read("dim_client").where(F.col("client_id").isin(*numbers)).count()

    assert held(refresh.current(wh)) == 0
    assert months == {p.name for p in Path(refresh.current(wh).path("fact_transactions")).glob("*/*")}
    assert all(r.nb_effacees == 0 for r in erasure.erase_clients(wh, [merged.client_num]).collect())
    refresh.build_layers(pipeline, wh)
    assert held(refresh.current(wh)) == 0


def test_repeated_payments_name_the_one_before(spark):
    """Payments made up for the test: a series, a failed one, another amount and one too late."""
    day = dt.date(2024, 5, 1)
    payments = [(1, 0, "5.00", "Effectuee"), (2, 0, "5.00", "En cours"), (3, 3, "5.00", "Effectuee"), (4, 7, "5.00", "Effectuee")]
    payments += [(5, 1, "5.00", "Echouee"), (6, 1, "6.00", "Effectuee")]
    fact = spark.createDataFrame([(k, 9, "Virement", "Mobile", m, s, day + dt.timedelta(d)) for k, d, m, s in payments],
                                 "transaction_id bigint, client_id bigint, type_transaction string, canal string, montant string, statut string, date_transaction date")
    found = analytics.repeated_payments(fact.withColumn("montant", F.col("montant").cast("decimal(12,2)"))).collect()
    assert sorted((r.transaction_id, r.transaction_id_precedente, r.ecart_jours) for r in found) == [(2, 1, 0), (3, 2, 3)]


def test_export_profile_and_client_files(spark, odd_dir):
    raw = exports.transaction_export(spark, odd_dir).collect()
    profile = {(r.table_name, r.colonne): r for r in jobs.export_profile(spark, odd_dir).collect()}
    assert len(profile) == 20
    for column in TRANSACTION_COLUMNS:
        values = [r[column] for r in raw if r[column] is not None]
        counts = Counter(values)
        most = min(counts, key=lambda v: (-counts[v], v.encode())) if counts else None
        r = profile["transaction_export", column]
        assert (r.nb_lignes, r.nb_nuls, r.nb_distincts, r.valeur_frequente, r.nb_frequente) == (len(raw), len(raw) - len(values), len(counts), most, counts[most])
        assert r.nb_vides == sum(not v.strip(" ") for v in values)
        assert r.nb_espaces == sum(v != v.strip(" ") and bool(v.strip(" ")) for v in values)
        assert (r.longueur_min, r.longueur_max) == (min(map(len, values)), max(map(len, values)))
    files = jobs.rejected_clients_by_file(spark, odd_dir).collect()
    assert all(r.lignes_recues == sum(r[2:]) for r in files)
    assert sum(r.lignes_client for r in files) == Pipeline.from_folder(spark, odd_dir).clean_clients.count()
