"""DuckDB SQL for the quoting queries. The skewed replay is a recursive CTE, one step per trade."""

from desklens.queries.features_sql import SPREAD_ALPHA
from desklens.queries.tape_sql import (
    DATE_SPLIT,
    MID_COLUMNS,
    SERIES_WINDOW,
    TRADES_WITH_VALID_TS,
    nullify_non_finite,
    finite_or_null,
)

_STANDARD_SCENARIOS = """
FROM (VALUES (0::BIGINT, 0.6e0, 3e0, 1e-5), (1, 0.3e0, 6e0, 1e-4), (2, 0.9e0, 1e0, 1e-6))
    s(scenario_id, lam, gamma, phi)
"""
_STORED_SCENARIOS = nullify_non_finite("fill_scenarios", ["lam", "gamma", "phi"])
_STANDARD_RULE = "SELECT 'inventory_skew' AS strategy, 0.6e0 AS skew, 75 AS dead_zone"
_SEARCHED_RULES = """
SELECT skew || '/' || dead_zone AS strategy, skew, dead_zone
FROM (SELECT skew, unnest([0, 75, 150]) AS dead_zone FROM unnest([0.3e0, 0.6e0, 0.9e0]) s(skew))
"""
_METRIC_COLUMNS = [
    *(
        "total_gross_pnl",
        "total_penalty",
        "total_net_pnl",
        "daily_mean_pnl",
        "daily_std_pnl",
    ),
    *("sharpe_like_score", "max_drawdown", "fill_rate", "average_abs_inventory"),
    *("average_end_inventory_abs", "average_delta_bid", "average_delta_ask"),
]
_HALF_SPREAD = "sigma * (1 + greatest(alpha - 0.5, 0))"


def _clip_delta(delta: str) -> str:
    return f"least(greatest({delta}, 0.5 * sigma), 0.005)"


def _clip_to_unit_interval(column: str) -> str:
    return f"least(greatest(if(isnan({column}), 0, coalesce({column}, 0)), 0), 1) AS {column}"


def skewed_deltas_sql(inventory: str, skew: str = "0.6", dead_zone: str = "75") -> str:
    inventory_pressure = (
        f"tanh(sign({inventory}) * greatest(abs({inventory}) - {dead_zone}, 0) / 400)"
    )
    shift = f"{skew} * sigma * {inventory_pressure} * (1 + 2 * eta * eta)"
    delta_bid = _clip_delta(f"{_HALF_SPREAD} + {shift}")
    delta_ask = _clip_delta(f"{_HALF_SPREAD} - {shift}")
    return f"{delta_bid} AS delta_bid, {delta_ask} AS delta_ask"


MID_RETURNS = f"""
SELECT *, (m0 - lag(m0) OVER series) / nullif(lag(m0) OVER series, 0) AS mid_return,
    row_number() OVER series AS seq
FROM ({TRADES_WITH_VALID_TS}) WINDOW {SERIES_WINDOW}
"""

_QUOTED_TRADES = f"""
SELECT *,
    greatest(sqrt(avg(mid_return * mid_return)
        OVER (series ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)), 1e-6) AS sigma,
    epoch(ts - min(ts) OVER whole)
        / greatest(epoch(max(ts) OVER whole - min(ts) OVER whole), 1) AS eta,
    {SPREAD_ALPHA} AS alpha
FROM ({MID_RETURNS}) WINDOW {SERIES_WINDOW}, whole AS (PARTITION BY instrument, trade_day)
"""

DAILY_SIGMA = f"""
SELECT instrument, trade_day, count(*) AS trades, count(mid_return) AS return_count,
    coalesce(sqrt(avg(mid_return * mid_return)), 1e-6) AS daily_sigma
FROM ({MID_RETURNS}) GROUP BY instrument, trade_day
"""


def _fill_draws(scenarios: str) -> str:
    return f"""
    SELECT *, ('0x' || md5('fill' || scenario_id || ':' || trade_id)[1:8])::BIGINT / 2 ** 32 AS u
    FROM ({_QUOTED_TRADES}), ({scenarios})
    """


def _fill_condition(delta: str) -> str:
    return f"side * volume IS NOT NULL AND u < lam * exp(-gamma * {delta} / sigma)"


def _ledger(replayed_trades: str) -> str:
    return f"""
    SELECT strategy, scenario_id, phi, instrument, trade_day, seq, trade_id, delta_bid, delta_ask,
        filled,
        if(filled, m0 * (1 - side * if(side = 1, delta_bid, delta_ask)), NULL) AS fill_price,
        side * volume * (({" + ".join(MID_COLUMNS)}) / 6 - fill_price) AS pnl, inventory
    FROM ({replayed_trades})
    """


def _symmetric_ledger(scenarios: str) -> str:
    return _ledger(f"""
    SELECT *, delta_bid AS delta_ask, {_fill_condition("delta_bid")} AS filled,
        sum(if(filled, side * volume, 0)) OVER (
            PARTITION BY strategy, scenario_id, instrument, trade_day ORDER BY seq) AS inventory
    FROM (
        SELECT *, unnest(['fixed', 'vol_alpha']) AS strategy,
            unnest([{_clip_delta("0.0003")}, {_clip_delta(_HALF_SPREAD)}]) AS delta_bid
        FROM ({_fill_draws(scenarios)}))
    """)


def _skewed_ledger_sql(scenarios: str, strategies: str = _STANDARD_RULE) -> str:
    return _ledger(f"""
    WITH RECURSIVE steps AS MATERIALIZED (
        SELECT *, dense_rank() OVER (ORDER BY strategy, scenario_id, instrument, trade_day) AS run
        FROM ({_fill_draws(scenarios)}), ({strategies})),
    walk(run, seq, delta_bid, delta_ask, filled, inventory) AS (
        SELECT DISTINCT run, 0::BIGINT, 0e0, 0e0, false, 0e0 FROM steps
        UNION ALL
        SELECT run, seq, delta_bid, delta_ask,
            {_fill_condition("if(side = 1, delta_bid, delta_ask)")} AS hit, held + if(hit, side * volume, 0)
        FROM (
            SELECT steps.*, walk.inventory AS held,
                {skewed_deltas_sql("walk.inventory", "skew", "dead_zone")}
            FROM walk JOIN steps ON steps.run = walk.run AND steps.seq = walk.seq + 1))
    FROM steps JOIN walk USING (run, seq)
    """)


def _daily_pnl_sql(ledger: str) -> str:
    return f"""
    SELECT strategy, scenario_id, instrument, trade_day, count(*) AS trades,
        count(*) FILTER (filled) AS fills, coalesce(sum(pnl), 0) AS gross_pnl,
        arg_max(inventory, seq) AS closing_inventory,
        phi * closing_inventory ** 2 * daily_sigma AS penalty, gross_pnl - penalty AS net_pnl,
        sum(abs(inventory)) AS exposure, sum(delta_bid) AS bids, sum(delta_ask) AS asks
    FROM ({ledger}) JOIN ({DAILY_SIGMA}) USING (instrument, trade_day)
    GROUP BY strategy, scenario_id, instrument, trade_day, phi, daily_sigma
    """


def _all_strategies_daily_pnl_sql(scenarios: str) -> str:
    return _daily_pnl_sql(
        f"({_symmetric_ledger(scenarios)}) UNION ALL ({_skewed_ledger_sql(scenarios)})"
    )


def _equity_curves_sql(daily_pnl: str, group_keys: str) -> str:
    return f"""
    SELECT *, max(cumulative_pnl) OVER (PARTITION BY {group_keys} ORDER BY trade_day) AS peak_pnl,
        peak_pnl - cumulative_pnl AS drawdown
    FROM (
        SELECT {group_keys}, trade_day, sum(net_pnl) AS net,
            sum(net) OVER (PARTITION BY {group_keys} ORDER BY trade_day) AS cumulative_pnl
        FROM {daily_pnl} GROUP BY {group_keys}, trade_day)
    """


def _backtest_metrics_sql(
    daily_pnl: str, group_keys: str = "split, strategy, scenario_id"
) -> str:
    return f"""
    WITH closed AS (SELECT d.*, split FROM ({daily_pnl}) d JOIN ({DATE_SPLIT}) USING (trade_day))
    SELECT {group_keys}, {", ".join(_METRIC_COLUMNS)}
    FROM (
        SELECT {group_keys}, sum(gross_pnl) AS total_gross_pnl, sum(penalty) AS total_penalty,
            sum(fills) / sum(trades) AS fill_rate,
            sum(exposure) / sum(trades) AS average_abs_inventory,
            avg(abs(closing_inventory)) AS average_end_inventory_abs,
            sum(bids) / sum(trades) AS average_delta_bid,
            sum(asks) / sum(trades) AS average_delta_ask
        FROM closed GROUP BY {group_keys})
    JOIN (
        SELECT {group_keys}, sum(net) AS total_net_pnl, avg(net) AS daily_mean_pnl,
            stddev_pop(net) AS daily_std_pnl, max(drawdown) AS max_drawdown,
            total_net_pnl / greatest(daily_std_pnl, 1) AS sharpe_like_score
        FROM ({_equity_curves_sql("closed", group_keys)}) GROUP BY {group_keys}) USING ({group_keys})
    """


INVENTORY_SKEW_QUOTES = f"""
SELECT state_id, {skewed_deltas_sql("inventory")}
FROM (
    SELECT state_id, coalesce({finite_or_null("inventory")}, 0) AS inventory,
        greatest({finite_or_null("sigma")}, 1e-6) AS sigma, {_clip_to_unit_interval("alpha")}, {_clip_to_unit_interval("eta")}
    FROM market_states)
"""

BASELINE_QUOTES = f"""
SELECT state_id, unnest(['fixed', 'vol_alpha']) AS strategy,
    unnest([{_clip_delta("0.0003")}, {_clip_delta(_HALF_SPREAD)}]) AS delta
FROM (
    SELECT state_id, greatest(if(isnan(sigma), NULL, sigma), 1e-6) AS sigma, {_clip_to_unit_interval("alpha")}
    FROM market_states)
"""

QUOTE_INPUTS = f"SELECT trade_id, sigma, eta, alpha FROM ({_QUOTED_TRADES})"

FILL_PROBABILITY = f"""
SELECT trade_id, scenario_id, least({_HALF_SPREAD}, 0.005) AS delta,
    if(lam + gamma IS NULL, NULL,
        least(greatest(lam * exp(-gamma * delta / sigma), 0), 1)) AS p_fill
FROM ({_fill_draws(_STORED_SCENARIOS)})
"""

BASELINE_REPLAY = f"""
SELECT strategy, scenario_id, trade_id, delta_bid AS delta, filled, fill_price, pnl, inventory
FROM ({_symmetric_ledger(_STANDARD_SCENARIOS)})
"""

INVENTORY_REPLAY = f"""
SELECT scenario_id, trade_id, delta_bid, delta_ask, filled, fill_price, pnl, inventory
FROM ({_skewed_ledger_sql(_STANDARD_SCENARIOS)})
"""

DAILY_PNL = f"""
SELECT * EXCLUDE (exposure, bids, asks) FROM ({_all_strategies_daily_pnl_sql(_STANDARD_SCENARIOS)})
"""

PNL_DRAWDOWN = f"""
SELECT * RENAME (net AS net_pnl),
    max(drawdown) OVER (PARTITION BY strategy, scenario_id ORDER BY trade_day) AS max_drawdown
FROM ({_equity_curves_sql(f"({DAILY_PNL})", "strategy, scenario_id")})
"""

BACKTEST_METRICS = _backtest_metrics_sql(
    _all_strategies_daily_pnl_sql(_STANDARD_SCENARIOS)
)

QUOTE_STRATEGY_BACKTEST = f"""
SELECT strategy, split, {", ".join(f"avg({metric}) AS {metric}" for metric in _METRIC_COLUMNS)}
FROM ({BACKTEST_METRICS}) WHERE split = 'test' GROUP BY strategy, split
"""

QUOTE_PARAMETER_SEARCH = f"""
SELECT skew, dead_zone, avg(sharpe_like_score) FILTER (split = 'validation') AS validation_score,
    avg(sharpe_like_score) FILTER (split = 'test') AS test_score,
    row_number() OVER (ORDER BY round(validation_score, 6) DESC, skew, dead_zone) = 1 AS chosen
FROM ({_SEARCHED_RULES})
LEFT JOIN ({_backtest_metrics_sql(_daily_pnl_sql(_skewed_ledger_sql(_STANDARD_SCENARIOS, _SEARCHED_RULES)))})
    USING (strategy)
GROUP BY skew, dead_zone
"""

_COMPLETE_SCENARIOS = f"FROM ({_STORED_SCENARIOS}) WHERE lam + gamma + phi IS NOT NULL"

SCENARIO_SWEEP = f"""
SELECT scenario_id, strategy, total_net_pnl, total_penalty, sharpe_like_score, max_drawdown,
    fill_rate,
    row_number() OVER (
        PARTITION BY scenario_id ORDER BY round(sharpe_like_score, 6) DESC, strategy
    )::INT AS score_rank
FROM ({_backtest_metrics_sql(_all_strategies_daily_pnl_sql(_COMPLETE_SCENARIOS), "strategy, scenario_id")})
"""
