"""NumPy reference implementation for verifying boosted trees against DuckDB-computed features."""

import math

import numpy as np
import pandas as pd
from pytest import approx

from desklens.operators.models.examples import TreeSettings
from desklens.queries.features_sql import IMPUTED_FEATURES
from tests.support import create_duckdb_views


def load_model_inputs(data_dir: str) -> pd.DataFrame:
    future_mid = "[m5, m10, m15, m20, m25, m30][tau // 5]"
    markout = f"t.side * ({future_mid} - t.trade_price)"
    return create_duckdb_views(data_dir).sql(f"""
            SELECT f.*, coalesce(isfinite({markout}) AND {markout} < 0, false)::INT AS adverse
            FROM ({IMPUTED_FEATURES}) f JOIN trades t USING (trade_id)
        """).df()


def replay_trees(
    nodes: pd.DataFrame,
    trades: pd.DataFrame,
    holdout_ids: set[int],
    settings: TreeSettings,
) -> np.ndarray:
    """Validate one horizon's tree nodes against the trades and return predicted probabilities."""
    train_mask = (
        (trades.split == "train") & ~trades.trade_id.isin(holdout_ids)
    ).to_numpy()
    labels = trades.adverse.to_numpy()
    base_rate = labels[train_mask].mean()
    assert nodes.base_margin.unique() == approx([math.log(base_rate / (1 - base_rate))])
    assert sorted(nodes.round_no.unique()) == list(range(1, nodes.round_no.max() + 1))

    margin = np.full(len(trades), nodes.base_margin.iloc[0])
    for _, tree in nodes.sort_values("path").groupby("round_no"):
        p = 1 / (1 + np.exp(-margin))
        pending_masks = {"": np.ones(len(trades), bool)}
        assert tree.leaf_value.count() <= settings.boosted_leaves
        for node in tree.itertuples():
            node_mask = pending_masks.pop(node.path)
            fit_mask = node_mask & train_mask
            expected_stats = (
                fit_mask.sum(),
                labels[fit_mask].sum(),
                (p - labels)[fit_mask].sum(),
                (p * (1 - p))[fit_mask].sum(),
            )
            actual_stats = node.trades, node.adverse_trades, node.gradient, node.hessian
            assert np.allclose(actual_stats, expected_stats, rtol=0, atol=1e-8), node
            assert node.trades >= settings.boosted_leaf_rows or not node.path
            if pd.isna(node.feature):
                newton_step = -node.gradient / (node.hessian + settings.l2_penalty)
                assert math.isclose(
                    node.leaf_value, settings.learning_rate * newton_step
                )
                assert math.isnan(node.threshold)
                margin[node_mask] += node.leaf_value
            else:
                assert math.isnan(node.leaf_value)
                name, is_indicator, client = node.feature.partition("=")
                values = (
                    trades.client == client if is_indicator else trades[name].fillna(0)
                )
                left_mask = values.to_numpy() <= node.threshold
                pending_masks |= {
                    node.path + "L": node_mask & left_mask,
                    node.path + "R": node_mask & ~left_mask,
                }
        assert not pending_masks
    return 1 / (1 + np.exp(-margin))


def mean_log_loss(labels, probabilities) -> float:
    return -np.log(
        np.abs(1 - np.asarray(labels) - np.clip(probabilities, 0.001, 0.999))
    ).mean()
