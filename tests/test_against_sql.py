"""Check that every query with a reference SQL implementation returns the same rows as DuckDB."""

from importlib import import_module

import pytest

from tests.support import assert_same_rows, create_duckdb_views

QUERY_MODULES = (
    "tape",
    "clients",
    "features",
    "thresholds",
    "quoting",
    "curves",
    "swaps",
    "streams",
)


def _discover_query_sql_pairs() -> dict:
    pairs = {}
    for module_name in QUERY_MODULES:
        query_module, sql_module = (
            import_module(f"desklens.queries.{module_name}{suffix}")
            for suffix in ("", "_sql")
        )
        for name, query in vars(query_module).items():
            is_query = (
                getattr(query, "__module__", None) == query_module.__name__
                and name[0] != "_"
            )
            if is_query and hasattr(sql_module, name.upper()):
                pairs[name] = query, getattr(sql_module, name.upper())
    return pairs


QUERY_SQL_PAIRS = _discover_query_sql_pairs()

# Together, these cover every operator with a separate code path for hot keys or large lookups.
SKEW_SENSITIVE_QUERIES = (
    "trade_file_audit",
    "trade_tape_load",
    "pnl_restatement_report",
    "client_one_hot",
    "imputed_features",
    "daily_sigma",
    "baseline_replay",
    "inventory_replay",
    "scenario_sweep",
    "discount_factors",
    "swap_quote_risk",
    "stream_externalization",
)

# The sample books hold notionals in the hundreds of millions, so their floating-point error
# propagates to results near zero.
ABSOLUTE_TOLERANCE = {"desklens.queries.swaps": 1e-4}


def _assert_matches_sql(spark, name: str, data_dir: str, absolute: float = 1e-9) -> int:
    query, sql = QUERY_SQL_PAIRS[name]
    expected = create_duckdb_views(data_dir).sql(sql).to_arrow_table()
    assert_same_rows(query(spark, data_dir), expected, absolute=absolute)
    return expected.num_rows


@pytest.mark.parametrize("name", QUERY_SQL_PAIRS)
def test_query_matches_sql_on_sample_data(spark, tables, name):
    tolerance = ABSOLUTE_TOLERANCE.get(QUERY_SQL_PAIRS[name][0].__module__, 1e-9)
    assert _assert_matches_sql(spark, name, tables, tolerance) > 0


@pytest.mark.parametrize("name", QUERY_SQL_PAIRS)
def test_query_matches_sql_on_edge_case_data(spark, awkward_tables, name):
    assert _assert_matches_sql(spark, name, awkward_tables) > 0


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", SKEW_SENSITIVE_QUERIES)
def test_hot_keys_are_split_without_changing_results(spark, awkward_tables, name):
    assert _assert_matches_sql(spark, name, awkward_tables) > 0
