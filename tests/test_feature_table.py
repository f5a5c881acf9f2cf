"""Tests for the materialized feature table, which computes history features on arrays."""

from unittest.mock import patch

import pytest

from desklens.operators.flow import features
from desklens.operators.flow.tape import get_timestamped_trades
from desklens.operators.models import inputs
from desklens.session import session_settings
from desklens.sources.tables import read_table
from tests.support import assert_same_rows, get_physical_plan


@pytest.mark.parametrize("cut_series", [False, True])
def test_materialized_history_uses_one_window_and_matches_windowed_features(
    spark, awkward_tables, request, cut_series
):
    if cut_series:
        request.getfixturevalue("as_if_large")
    trades_df = get_timestamped_trades(read_table(spark, awkward_tables, "trades"))
    with (
        session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}),
        patch.object(
            inputs, "materialize", wraps=inputs.materialize
        ) as materialize_spy,
    ):
        features_df = inputs.build_feature_table(trades_df)
    assert get_physical_plan(materialize_spy.call_args.args[0]).count("Window [") == 1
    columns = ["trade_id", *features.HISTORY_FEATURES]
    assert_same_rows(
        features_df.select(columns),
        features.with_history_features(trades_df).select(columns),
        0,
        0,
    )
