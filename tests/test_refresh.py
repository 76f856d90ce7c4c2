"""A refresh publishes all its tables together or none, and reports can read them."""

import pytest

from comptoir.plans import refresh, reports, star
from comptoir.plans.pipeline import Pipeline
from comptoir.sources.warehouse import Warehouse


def test_reports_read_the_stored_star_and_a_broken_one_replaces_nothing(spark, sf_small, monkeypatch):
    p, wh = Pipeline.from_folder(spark, sf_small), Warehouse.fresh(spark, "refresh")
    refresh.build_layers(p, wh)
    good = refresh.current(wh)
    fact = star.stored_fact_rows(good.read("fact_transactions"), good.read("dim_agence"))
    clients = good.read("dim_client")
    rows = lambda df: sorted(map(repr, df.collect()))
    assert rows(reports.segment_totals(fact, clients)) == rows(reports.segment_totals(p.fact_rows, p.clean_clients))
    assert rows(reports.branch_performance(fact)) == rows(reports.branch_performance(p.fact_rows))

    whole = star.dim_client
    monkeypatch.setattr(star, "dim_client", lambda clean: whole(clean).union(whole(clean).limit(1)))
    with pytest.raises(refresh.StarValidationError, match="dim_client.client_id"):
        refresh.build_layers(p, wh)
    assert refresh.current(wh).root == good.root
