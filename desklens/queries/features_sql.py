"""DuckDB SQL for the feature queries."""

from desklens.queries.tape_sql import (
    CLEAN_TRADES,
    SERIES_WINDOW,
    SPLIT_TRADES,
    TAUS,
    TRADES_WITH_VALID_TS,
    by_horizon,
    nullify_non_finite,
    parse_date_sql,
    parse_time_sql,
)

SPREAD_ALPHA = (
    "1 / (1 + exp(3 - 10000 * coalesce(CASE WHEN m0 > 0 THEN spread / m0 END, 0)))"
)

_LOG_VOLUME = "ln(1 + CASE WHEN volume > -1 THEN volume END)"
_MARKET_COLUMNS = ["volume", "trade_price", "m0", "spread"]
_RATE_LEVELS = {
    "client": ["client"],
    "client_tau": ["client", "tau"],
    "client_side": ["client", "side"],
    "client_side_tau": ["client", "side", "tau"],
    "side_tau": ["side", "tau"],
}
_ROLLING_WINDOWS = f"""{SERIES_WINDOW},
    last_20 AS (series ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING),
    last_50 AS (series ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING)"""


def _rate_level(level: str, group_keys: list[str]) -> str:
    columns = (
        key if key in group_keys else f"NULL AS {key}"
        for key in ("client", "side", "tau")
    )
    return f"""
    SELECT '{level}' AS rate_level, {", ".join(columns)},
        count(*) AS observations, avg(adverse) AS rate
    FROM observed WHERE {" AND ".join(["true", *(f"{key} IS NOT NULL" for key in group_keys)])}
    GROUP BY ({", ".join(group_keys)}) HAVING count(*) > 0
    """


def _rate_join(level: str, join_keys: list[str]) -> str:
    join_condition = " AND ".join(f"r_{level}.{key} = t.{key}" for key in join_keys)
    return f"LEFT JOIN rates r_{level} ON r_{level}.rate_level = '{level}' AND {join_condition}"


def _rate_column(level: str) -> str:
    overall_rate = "(SELECT rate FROM rates WHERE rate_level = 'overall')"
    return f"coalesce(r_{level}.rate, {overall_rate}) AS {level}_adverse_rate"


CALENDAR_FEATURES = f"""
SELECT trade_id, hour(ts)::INT AS hour, minute(ts)::INT AS minute, second(ts)::INT AS second,
    (isodow(ts) - 1)::INT AS day_of_week, epoch(ts::TIME)::INT AS seconds_from_midnight
FROM ({TRADES_WITH_VALID_TS})
"""

PRICE_VOLUME_FEATURES = f"""
SELECT trade_id, trade_price - m0 AS price_vs_mid, abs(price_vs_mid) AS abs_price_vs_mid,
    spread / nullif(m0, 0) AS relative_spread,
    price_vs_mid / nullif(spread, 0) AS price_vs_mid_in_spreads,
    abs(price_vs_mid_in_spreads) AS abs_price_vs_mid_in_spreads,
    side * price_vs_mid AS side_x_price_vs_mid,
    side * price_vs_mid_in_spreads AS side_x_price_vs_mid_in_spreads,
    side * volume AS signed_volume, {_LOG_VOLUME} AS log_volume, side * log_volume AS side_x_volume
FROM ({CLEAN_TRADES})
"""

MID_MOMENTUM = f"""
SELECT trade_id, m0 - lag(m0, 10) OVER series AS m0_change_10,
    m0 - lag(m0, 20) OVER series AS m0_change_20, m0 - lag(m0, 50) OVER series AS m0_change_50,
    side * m0_change_10 AS side_m0_change_10, side * m0_change_20 AS side_m0_change_20,
    side * m0_change_50 AS side_m0_change_50
FROM ({TRADES_WITH_VALID_TS}) WINDOW {SERIES_WINDOW}
"""

ROLLING_VOLATILITY = f"""
SELECT trade_id,
    if(count(step) OVER last_20 >= 5, stddev_samp(step) OVER last_20, NULL) AS m0_volatility_20,
    if(count(step) OVER last_50 >= 10, stddev_samp(step) OVER last_50, NULL) AS m0_volatility_50
FROM (SELECT *, m0 - lag(m0) OVER series AS step FROM ({TRADES_WITH_VALID_TS}) WINDOW {SERIES_WINDOW})
WINDOW {_ROLLING_WINDOWS}
"""

ROLLING_SIGNED_FLOW = f"""
SELECT trade_id, sum(flow) OVER last_20 AS signed_flow_20, sum(flow) OVER last_50 AS signed_flow_50,
    side * signed_flow_20 AS side_signed_flow_20, side * signed_flow_50 AS side_signed_flow_50
FROM (SELECT *, side * {_LOG_VOLUME} AS flow FROM ({TRADES_WITH_VALID_TS})) WINDOW {_ROLLING_WINDOWS}
"""

ROLLING_SPREAD = f"""
SELECT trade_id,
    if(count(spread) OVER last_20 >= 5, avg(spread) OVER last_20, NULL) AS spread_roll_mean_20,
    if(count(spread) OVER last_50 >= 10, avg(spread) OVER last_50, NULL) AS spread_roll_mean_50,
    spread / nullif(spread_roll_mean_20, 0) AS spread_ratio_20,
    spread / nullif(spread_roll_mean_50, 0) AS spread_ratio_50
FROM ({TRADES_WITH_VALID_TS}) WINDOW {_ROLLING_WINDOWS}
"""

HORIZON_FEATURES = f"""
SELECT trade_id, tau, tau / 30 * log_volume AS volume_x_tau,
    tau / 30 * relative_spread AS spread_x_tau,
    tau / 30 * side_m0_change_20 AS side_momentum_20_x_tau,
    tau / 30 * side_signed_flow_50 AS side_flow_50_x_tau
FROM (SELECT *, unnest({TAUS}) AS tau FROM ({MID_MOMENTUM}))
JOIN ({PRICE_VOLUME_FEATURES}) USING (trade_id) JOIN ({ROLLING_SIGNED_FLOW}) USING (trade_id)
"""

ADVERSE_RATE_TABLES = f"""
WITH observed AS (FROM ({by_horizon(SPLIT_TRADES)}) WHERE split = 'train')
{"UNION ALL".join(_rate_level(*level) for level in {"overall": [], **_RATE_LEVELS}.items())}
"""

ADVERSE_RATE_FEATURES = f"""
WITH rates AS ({ADVERSE_RATE_TABLES})
SELECT trade_id, t.tau, split, {", ".join(map(_rate_column, _RATE_LEVELS))}
FROM ({by_horizon(SPLIT_TRADES)}) t
{" ".join(_rate_join(*level) for level in _RATE_LEVELS.items())}
"""

PRIOR_DAY_ADVERSE_RATES = f"""
WITH observed AS ({by_horizon(TRADES_WITH_VALID_TS)})
SELECT client, trade_day, tau,
    (SELECT count(*) FROM observed o
        WHERE o.client = d.client AND o.tau = d.tau AND o.trade_day < d.trade_day) AS prior_trades,
    coalesce(
        (SELECT avg(adverse) FROM observed o
            WHERE o.client = d.client AND o.tau = d.tau AND o.trade_day < d.trade_day),
        (SELECT avg(adverse) FROM observed o
            WHERE o.tau = d.tau AND o.trade_day < d.trade_day)) AS rate
FROM (SELECT DISTINCT client, trade_day, tau FROM observed WHERE client IS NOT NULL) d
"""

CLIENT_ONE_HOT = f"""
WITH tape AS ({SPLIT_TRADES}),
vocabulary AS (
    SELECT client, (row_number() OVER (ORDER BY client) - 1)::INT AS hot_index
    FROM tape WHERE split = 'train' AND client IS NOT NULL GROUP BY client)
SELECT trade_id, (SELECT count(*) FROM vocabulary)::INT AS width, hot_index
FROM tape LEFT JOIN vocabulary USING (client)
"""

_FEATURE_COLUMNS = "COLUMNS(* EXCLUDE (trade_id, tau, split, client))::DOUBLE"

UNFILLED_FEATURES = f"""
FROM (SELECT trade_id, split, client, side, {", ".join(_MARKET_COLUMNS)} FROM ({SPLIT_TRADES}))
JOIN ({CALENDAR_FEATURES}) USING (trade_id)
JOIN (SELECT trade_id, tau, tau / 30 AS tau_scaled FROM ({by_horizon(CLEAN_TRADES)}))
    USING (trade_id)
JOIN ({PRICE_VOLUME_FEATURES}) USING (trade_id)
JOIN ({MID_MOMENTUM}) USING (trade_id)
JOIN ({ROLLING_VOLATILITY}) USING (trade_id)
JOIN ({ROLLING_SIGNED_FLOW}) USING (trade_id)
JOIN ({ROLLING_SPREAD}) USING (trade_id)
JOIN ({HORIZON_FEATURES}) USING (trade_id, tau)
JOIN (SELECT * EXCLUDE (split) FROM ({ADVERSE_RATE_FEATURES})) USING (trade_id, tau)
"""

IMPUTED_FEATURES = f"""
SELECT trade_id, tau, split, client,
    coalesce(
        {_FEATURE_COLUMNS},
        median(if(split = 'train', {_FEATURE_COLUMNS}, NULL)) OVER (PARTITION BY tau))
FROM ({UNFILLED_FEATURES})
"""

COMPLETE_REQUESTS = f"""
WITH train AS (FROM ({SPLIT_TRADES}) WHERE split = 'train'),
filled AS (
    SELECT DISTINCT request_id, coalesce(tau, horizon, 30) AS tau,
        if(trade_date IS NULL, (SELECT max(trade_day) FROM train), {parse_date_sql("trade_date")})
            + {parse_time_sql("coalesce(trade_time, '00:00:00')")} AS ts,
        coalesce(client, (
            SELECT client FROM train WHERE client IS NOT NULL
            GROUP BY client ORDER BY count(*) DESC, client LIMIT 1)) AS client,
        coalesce(side, 1) AS side,
        {", ".join(f"coalesce({c}, (SELECT median({c}) FROM train)) AS {c}" for c in _MARKET_COLUMNS)}
    FROM ({nullify_non_finite("score_requests", _MARKET_COLUMNS)}))
SELECT *,
    CASE WHEN ts IS NULL THEN 'bad_timestamp'
        WHEN tau NOT IN {tuple(TAUS)} THEN 'bad_horizon' ELSE 'ok' END AS status
FROM filled
"""

CLASSIFICATION_METRICS = f"""
WITH scored AS (
    SELECT split, tau, adverse, unnest(['rate', 'proxy']) AS scorer,
        least(greatest(unnest([client_side_tau_adverse_rate, {SPREAD_ALPHA}]), 0.001), 0.999) AS p
    FROM ({by_horizon(TRADES_WITH_VALID_TS)}) JOIN ({ADVERSE_RATE_FEATURES}) USING (trade_id, tau)),
metrics AS (
    SELECT scorer, split, tau, count(*) AS trades,
        avg(((p >= 0.5) = (adverse = 1))::INT) AS accuracy,
        coalesce(avg(adverse) FILTER (p >= 0.5), 0) AS precision,
        coalesce(avg((p >= 0.5)::INT) FILTER (adverse = 1), 0) AS recall,
        avg(if(adverse = 1, -ln(p), -ln(1 - p))) AS log_loss
    FROM scored GROUP BY scorer, split, tau)
FROM metrics
UNION ALL
SELECT scorer, split, 0, max(trades), avg(accuracy), avg("precision"), avg(recall), avg(log_loss)
FROM metrics GROUP BY scorer, split
"""
