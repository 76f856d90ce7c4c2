"""Accounting laws and star checks on the odd tables (nulls, repeats, repeated keys)."""

import pytest
from pyspark.sql import functions as F

from comptoir.functions.codes import parse_id
from comptoir.plans import cleaning, refresh
from comptoir.plans.pipeline import Pipeline
from comptoir.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def layers(spark, odd_dir):
    return refresh.build_layers(Pipeline.from_folder(spark, odd_dir), Warehouse.fresh(spark, "odd"))


def test_every_staged_row_is_accounted_for(layers):
    clients = layers.staged_clients.count()
    assert clients == layers.clean_clients.count() + cleaning.rejected_clients(layers.classified_clients).count()
    txns = layers.staged_transactions.count()
    assert txns == layers.fact.count() + cleaning.rejected_transactions(layers.classified_transactions).count()


def test_star_is_sound(layers):
    assert refresh.star_problems(layers.dim_date, layers.dim_client, layers.dim_agence, layers.fact) == []
    assert layers.fact.groupBy("transaction_id").count().where(F.col("count") > 1).count() == 0


def test_rerun_gives_the_same_star(spark, odd_dir, layers):
    again = refresh.build_layers(Pipeline.from_folder(spark, odd_dir), Warehouse.fresh(spark, "odd"))
    assert sorted(map(tuple, again.fact.collect())) == sorted(map(tuple, layers.fact.collect()))
    assert sorted(map(tuple, again.dim_agence.collect())) == sorted(map(tuple, layers.dim_agence.collect()))


def test_only_rows_that_need_comparison_are_shuffled_whole(spark, odd_dir, layers, monkeypatch):
    parts = []

    def note_parts(*args):
        parts.extend(classify(*args))
        return parts

    classify = cleaning._classify_single_rows
    monkeypatch.setattr(cleaning, "SHUFFLED_WHOLE", 0)
    monkeypatch.setattr(cleaning, "_classify_single_rows", note_parts)
    status = cleaning.client_status(layers.staged_clients, layers.clean_clients)
    rows = lambda df: sorted(map(repr, df.select(layers.classified_transactions.columns).collect()))
    got = cleaning.to_store(cleaning.classify_transactions(layers.staged_transactions, status))
    assert rows(got) == rows(layers.classified_transactions)
    to_compare, single = parts
    assert single.count() > 0 and single.groupBy("tid").count().where("count > 1").isEmpty()
    with_id = layers.staged_transactions.where(parse_id(F.col("transaction_id")).isNotNull()).count()
    assert to_compare.count() + single.count() == with_id
