"""Compare each query that has reference SQL against DuckDB, using edge-case rows and hot key splitting."""

from __future__ import annotations

import inspect
from importlib import import_module

import pytest

from cardpulse.functions.time import DAY
from cardpulse.plans import streams
from tests.compare import assert_matches_sql


def _iter_reference_queries():
    for module_name in (
        "ingest",
        "features",
        "stores",
        "serving",
        "training",
        "evaluation",
        "streams",
    ):
        sql_statements = vars(import_module(f"cardpulse.plans.{module_name}_sql"))
        for name, query in inspect.getmembers(
            import_module(f"cardpulse.plans.{module_name}"), inspect.isfunction
        ):
            if not name.startswith("_") and name.upper() in sql_statements:
                yield pytest.param(
                    query, sql_statements[name.upper()], id=f"{module_name}.{name}"
                )


@pytest.mark.parametrize(("query", "sql"), list(_iter_reference_queries()))
def test_query_matches_sql(spark, odd_tables, split_keys, monkeypatch, query, sql):
    monkeypatch.setattr(streams, "BATCH_SPAN", 4 * DAY)
    assert_matches_sql(query(spark, odd_tables), sql, odd_tables)
