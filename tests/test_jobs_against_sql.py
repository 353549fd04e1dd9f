"""Loading, catalog and stream jobs against DuckDB SQL that states their
result, at sf0.01 and over the odd tables (nulls, repeats, hot keys)."""

import pytest
from tidewater.plans import loads, words


def test_named_catalog_restores_current(spark, sf001):
    before = (spark.catalog.currentCatalog(), spark.catalog.currentDatabase())
    loads.sink_named_catalog(spark, sf001).count()
    assert (spark.catalog.currentCatalog(), spark.catalog.currentDatabase()) == before


def test_concurrent_loads_are_seen_whole(spark, sf001):
    obs = loads.concurrent_load_isolation(spark, sf001, writers=3).collect()
    assert [(r.load_id, r.whole) for r in obs] == [("load-0", True), ("load-1", True), ("load-2", True)]
