"""Incremental runs, reruns and month backfills end at the full-refresh result."""

import pytest
from pyspark.sql import functions as F

from comptoir import jobs
from comptoir.plans import cleaning, refresh, star
from comptoir.plans.pipeline import Pipeline
from comptoir.sources import exports
from comptoir.sources.warehouse import Warehouse

FACT_COLUMNS_BUT_BRANCH = ["transaction_id", "client_id", "date_id", "montant", "type_transaction", "canal", "statut", "frais"]


@pytest.fixture(scope="module")
def full(spark, sf_small):
    return refresh.build_layers(Pipeline.from_folder(spark, sf_small), Warehouse.fresh(spark, "full"))


def rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_runs_with_an_interruption_equal_the_full_refresh(spark, sf_small, full):
    loader = jobs._incremental_runs(spark, sf_small, runs=3)
    assert rows(loader.fact(), FACT_COLUMNS_BUT_BRANCH) == rows(full.fact, FACT_COLUMNS_BUT_BRANCH)
    assert rows(loader.clients(), full.dim_client.columns) == rows(full.dim_client, full.dim_client.columns)
    branch_ids = loader.branches()
    assert branch_ids.count() == branch_ids.select("agence_id").distinct().count()
    joined = loader.fact().join(branch_ids, "agence_id")
    assert joined.count() == loader.fact().count()


def test_every_row_without_a_fact_is_rejected_once(spark, sf_small, full):
    loader = jobs._incremental_runs(spark, sf_small, runs=2)
    expected = cleaning.rejected_transactions(full.classified_transactions)
    columns = ["transaction_id", "motif"]
    count = lambda df: {tuple(r) for r in df.groupBy(columns).count().collect()}
    assert count(loader.rejected()) == count(expected)


def test_each_branch_keeps_the_run_that_added_it(spark, sf_small):
    history = jobs.branch_dimension_history(spark, sf_small).collect()
    p = Pipeline.from_folder(spark, sf_small)
    key = lambda r: (r.nom_agence, r.ville, r.region)
    everything = {key(r) for r in star.distinct_branches(cleaning.clean_transactions(p.classified_transactions)).collect()}
    assert len({key(r) for r in history}) == len({r.agence_id for r in history}) == len(history)
    assert everything <= {key(r) for r in history}

    # What the first run knew, found by a pipeline over its files alone.
    def early(export):
        files = export.groupBy("fichier").agg(F.max("recu_le").alias("last")).where("last < '2025-01-01'")
        return export.join(files, "fichier", "left_semi")

    first = Pipeline(spark, early(exports.client_export(spark, sf_small)), early(exports.transaction_export(spark, sf_small)))
    known = {key(r) for r in star.distinct_branches(cleaning.clean_transactions(first.classified_transactions)).collect()}
    march = cleaning.clean_transactions(p.classified_transactions).where("date_transaction BETWEEN '2025-03-01' AND '2025-03-31'")
    filled = {key(r) for r in star.distinct_branches(march).collect()} - known
    for r in history:
        expected = (1, "increment") if key(r) in known else (2, "rattrapage") if key(r) in filled else (3, "increment")
        assert (r.execution, r.type_execution) == expected


def test_client_files_are_applied_without_transactions(spark, sf_small, full, tmp_path):
    exports.client_export(spark, sf_small).write.parquet(str(tmp_path / "client_export.parquet"))
    clients = jobs.client_upsert(spark, str(tmp_path))
    assert rows(clients, full.dim_client.columns) == rows(full.dim_client, full.dim_client.columns)


def made_up_transactions(spark, rows):
    """Transactions made up for the test: (id, client, date, amount, file, arrival)."""
    texts = "transaction_id string, client_id string, date_transaction string, montant string, fichier string, recu_le string"
    others = {"nom_agence": "Nord", "ville_agence": "Nord", "region_agence": "Nord", "type_transaction": "Virement", "canal": "Mobile", "statut": "Effectuee", "frais": "0"}
    found = spark.createDataFrame(rows, texts).withColumns({k: F.lit(v) for k, v in others.items()})
    return found.withColumn("recu_le", F.col("recu_le").cast("timestamp_ntz"))


def made_up_clients(spark, numbers, file):
    """Clients made up for the test, all received on one day."""
    columns = ("nom", "prenom", "date_naissance", "genre", "email", "telephone", "ville", "segment")
    found = spark.createDataFrame([(str(n), f"Nom{'abc'[n]}") for n in numbers], "client_id string, nom string")
    found = found.withColumns({c: F.lit("1990-01-01" if c == "date_naissance" else "x") for c in columns[1:]})
    return found.withColumns({"fichier": F.lit(file), "recu_le": F.lit("2024-01-01").cast("timestamp_ntz")})
