"""DuckDB SQL for the client queries."""

from desklens.queries.tape_sql import (
    CLEAN_TRADES,
    SPLIT_TRADES,
    TAUS,
    TRADES_WITH_VALID_TS,
    by_horizon,
)


def _pivot_horizons(column: str) -> str:
    return ", ".join(f"max({column}) FILTER (tau = {tau}) AS tau_{tau}" for tau in TAUS)


def _mean_over_horizons(column: str) -> str:
    return f"CASE WHEN count({column}) = 6 THEN avg({column}) END"


def horizon_means_sql(trades_sql: str, group_keys: str = "client") -> str:
    return f"""
    SELECT {group_keys}, tau, count(*) AS trades, 100 * avg(adverse) AS adverse_pct, avg(pnl) AS mean_pnl,
        avg(side * volume * (mid_tau - m0)) AS from_mid, avg(volume) AS mean_volume
    FROM ({by_horizon(trades_sql)}) WHERE client IS NOT NULL GROUP BY {group_keys}, tau
    """


def client_metrics_sql(trades_sql: str, group_keys: str = "client") -> str:
    return f"""
    SELECT *, if(round(agg_pnl, 9) >= 0, 'profitable', 'costly') AS client_class,
        CASE WHEN g IS NOT NULL AND v <> 0 THEN greatest(0, -g / v) END AS delta_star
    FROM (
        SELECT {group_keys}, max(trades) AS trades, {_pivot_horizons("mean_pnl")},
            {_mean_over_horizons("mean_pnl")} AS agg_pnl, {_mean_over_horizons("from_mid")} AS g,
            max(mean_volume) AS v
        FROM ({horizon_means_sql(trades_sql, group_keys)}) GROUP BY {group_keys})
    """


ADVERSITY_PROFILE_REPORT = f"""
SELECT client, {_pivot_horizons("adverse_pct")} FROM ({horizon_means_sql(CLEAN_TRADES)}) GROUP BY client
"""

CLIENT_PNL_REPORT = f"""
SELECT client, COLUMNS('tau_.*'), agg_pnl, delta_star FROM ({client_metrics_sql(CLEAN_TRADES)})
"""

CLIENT_CLASS = f"SELECT client, trades, agg_pnl, client_class FROM ({client_metrics_sql(CLEAN_TRADES)})"

_WEEKLY_TRADES = f"""
SELECT *, date_trunc('week', trade_day)::DATE AS week_start FROM ({TRADES_WITH_VALID_TS})
"""

CLIENT_CLASS_DRIFT = f"""
SELECT client, week_start, trades, agg_pnl, client_class,
    lag(client_class) OVER (PARTITION BY client ORDER BY week_start) AS previous_class,
    coalesce(previous_class <> client_class, false) AS flipped
FROM ({client_metrics_sql(_WEEKLY_TRADES, "client, week_start")})
"""

BREAKEVEN_SPREAD_HOLDOUT = f"""
WITH tape AS ({SPLIT_TRADES}),
learned AS ({client_metrics_sql("FROM tape WHERE split = 'train'")}),
tested AS (
    SELECT client, delta_star, tau, count(*) AS trades, avg(pnl) AS actual,
        avg(side * volume * (mid_tau - (m0 - side * delta_star))) AS repriced
    FROM ({by_horizon("FROM tape WHERE split = 'test'")}) JOIN learned USING (client)
    GROUP BY ALL)
SELECT client, delta_star, max(trades) AS test_trades, {_mean_over_horizons("actual")} AS actual_pnl,
    {_mean_over_horizons("repriced")} AS repriced_pnl
FROM tested GROUP BY client, delta_star
"""
