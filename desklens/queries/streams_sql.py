"""DuckDB SQL for the final state of each stream after its source table is fully consumed."""

from desklens.queries.clients_sql import horizon_means_sql
from desklens.queries.curves_sql import QUOTE_TICK_UPSERT, swap_curves_sql
from desklens.queries.features_sql import SPREAD_ALPHA
from desklens.queries.quoting_sql import MID_RETURNS, skewed_deltas_sql
from desklens.queries.tape_sql import (
    CLEAN_TRADES,
    TRADE_COLUMNS_SQL,
    TRADES_WITH_VALID_TS,
    by_horizon,
    validate_lines_sql,
)
from desklens.queries.thresholds_sql import (
    CLIENT_THRESHOLDS,
    OPTIMAL_THRESHOLD,
    SPREAD_SCORE,
)

STREAM_TRADE_FILE_INGEST = f"""
SELECT instrument, ts::DATE AS trade_day, count(DISTINCT file_id) AS files, count(*) AS trades,
    coalesce(sum(volume), 0) AS total_volume, min(ts) AS first_ts, max(ts) AS last_ts
FROM ({validate_lines_sql("(SELECT DISTINCT ON (instrument, body) * FROM trade_files)")})
WHERE accepted GROUP BY instrument, trade_day
"""

STREAM_CLIENT_ADVERSITY = f"""
SELECT client, tau, trades, adverse_pct, mean_pnl FROM ({horizon_means_sql(CLEAN_TRADES)})
"""

STREAM_FLOW_WINDOWS = f"""
SELECT instrument, time_bucket(INTERVAL 15 MINUTE, ts) AS window_start, count(*) AS trades,
    sum(adverse)::BIGINT AS adverse_trades, coalesce(sum(side * volume), 0) AS net_volume,
    coalesce(sum(pnl), 0) AS pnl
FROM ({by_horizon(TRADES_WITH_VALID_TS)}) WHERE tau = 30 GROUP BY instrument, window_start
"""

STREAM_RESEND_FILTER = f"""
SELECT min(trade_id) AS trade_id, count(*) AS copies, min(received_at) AS first_received_at,
    max(received_at) AS last_received_at
FROM ({CLEAN_TRADES}) GROUP BY {TRADE_COLUMNS_SQL}
"""

STREAM_LIVE_QUOTES = f"""
SELECT * EXCLUDE (eta), {skewed_deltas_sql("inventory")}
FROM (
    SELECT instrument, trade_day, count(*) AS trades, arg_max(trade_id, seq) AS last_trade_id,
        coalesce(sum(side * volume), 0) AS inventory,
        greatest(sqrt(avg(mid_return * mid_return) FILTER (seq > n - 20)), 1e-6) AS sigma,
        arg_max({SPREAD_ALPHA}, seq) AS alpha, 1 AS eta
    FROM (SELECT *, count(*) OVER (PARTITION BY instrument, trade_day) AS n FROM ({MID_RETURNS}))
    GROUP BY instrument, trade_day)
"""

STREAM_EXTERNALIZATION = f"""
SELECT *, score > theta AS externalized
FROM (
    SELECT trade_id, {SPREAD_SCORE} AS score,
        coalesce(theta_star, (SELECT theta FROM ({OPTIMAL_THRESHOLD}) WHERE tau = 30), 1) AS theta,
        if(theta_star IS NULL, 'shared', 'client') AS rule
    FROM ({CLEAN_TRADES}) LEFT JOIN (FROM ({CLIENT_THRESHOLDS}) WHERE tau = 30) USING (client))
"""

STREAM_CURVE_RECALIBRATION = swap_curves_sql(f"({QUOTE_TICK_UPSERT})")
