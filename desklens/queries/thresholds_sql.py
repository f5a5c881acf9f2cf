"""DuckDB SQL for the externalization queries, evaluating every threshold against every trade."""

from desklens.queries.clients_sql import client_metrics_sql
from desklens.queries.features_sql import SPREAD_ALPHA
from desklens.queries.tape_sql import SPLIT_TRADES, TAUS, by_horizon

SPREAD_SCORE = f"least(greatest({SPREAD_ALPHA}, 0.001), 0.999)"

_SCORED_TRADES = f"""
SELECT instrument, client, trade_day, split, tau, {SPREAD_SCORE} AS score, coalesce(pnl, 0) AS pnl
FROM ({by_horizon(SPLIT_TRADES)})
"""
_UNIFORM_GRID = (
    "SELECT step::INT AS step, step * 0.01::DOUBLE AS theta FROM range(101) r(step)"
)
_DESK_GRID = """
SELECT unnest(range(7)) AS step, unnest([0.5, 0.9, 0.35, 0.65, 1.0, 0.2, 0.0]::DOUBLE[]) AS theta
"""
_INTERNALIZED_PNL = "sum(if(score > theta, 0, pnl))"


def _tune_threshold_sql(group_keys: str, grid_sql: str = _UNIFORM_GRID) -> str:
    return f"""
    WITH tried AS MATERIALIZED (
        SELECT {group_keys}, step, theta, {_INTERNALIZED_PNL} FILTER (split = 'validation') AS validation_pnl,
            {_INTERNALIZED_PNL} FILTER (split = 'test') AS test_pnl
        FROM ({_SCORED_TRADES}), ({grid_sql}) WHERE split <> 'train' GROUP BY {group_keys}, step, theta)
    SELECT * EXCLUDE (step) FROM tried WHERE validation_pnl IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {group_keys} ORDER BY round(validation_pnl, 6) DESC, step) = 1
    """


THRESHOLD_PNL = f"""
SELECT split, client, tau, count(*) AS trades, count(*) FILTER (score > 0.5) AS externalized,
    sum(if(score > 0.5, 0, pnl)) AS kept_pnl, sum(pnl) AS keep_all_pnl
FROM ({_SCORED_TRADES}) WHERE client IS NOT NULL GROUP BY split, client, tau
"""

THRESHOLD_CURVE = f"""
SELECT tau, step, theta, count(*) FILTER (score <= theta) AS kept_trades,
    coalesce({_INTERNALIZED_PNL}, 0) AS validation_pnl
FROM (SELECT *, unnest({TAUS}) AS tau FROM ({_UNIFORM_GRID}))
LEFT JOIN (FROM ({_SCORED_TRADES}) WHERE split = 'validation') USING (tau)
GROUP BY tau, step, theta
"""

BEST_THRESHOLD = f"SELECT * EXCLUDE (test_pnl) FROM ({_tune_threshold_sql('instrument, tau', _DESK_GRID)})"

OPTIMAL_THRESHOLD = _tune_threshold_sql("tau")

CLIENT_THRESHOLDS = f"""
SELECT client, tau, theta AS theta_star, validation_pnl, test_pnl AS final_pnl
FROM ({_tune_threshold_sql("client, tau")}) WHERE client IS NOT NULL
"""

THRESHOLD_SUMMARY = f"""
SELECT CASE WHEN grouping(tau) = 0 THEN 'tau'
        WHEN grouping(client) = 0 THEN 'client' ELSE 'all' END AS scope,
    client, tau, count(*) AS pairs, avg(theta_star) AS mean_theta,
    coalesce(sum(final_pnl), 0) AS total_test_pnl
FROM ({CLIENT_THRESHOLDS}) GROUP BY GROUPING SETS ((tau), (client), ())
"""

_VALIDATION_CLASSES = client_metrics_sql(
    f"FROM ({SPLIT_TRADES}) WHERE split = 'validation'"
)

EXTERNALIZATION_UPLIFT = f"""
WITH decided AS (
    SELECT tau, pnl, unnest(['keep_all', 'shared', 'per_client', 'drop_costly']) AS policy,
        unnest([false, score > theta, score > coalesce(theta_star, theta),
            coalesce(client_class = 'costly', false)]) AS passed
    FROM ({_SCORED_TRADES})
    JOIN ({OPTIMAL_THRESHOLD}) USING (tau)
    LEFT JOIN ({CLIENT_THRESHOLDS}) USING (client, tau)
    LEFT JOIN ({_VALIDATION_CLASSES}) USING (client)
    WHERE split = 'test')
SELECT tau, policy, count(*) FILTER (passed) AS externalized, sum(if(passed, 0, pnl)) AS test_pnl,
    test_pnl - sum(pnl) AS uplift
FROM decided GROUP BY tau, policy
"""

WALK_FORWARD_THRESHOLDS = f"""
WITH daily AS (
    SELECT client, trade_day, tau, theta, {_INTERNALIZED_PNL} AS day_pnl,
        sum(day_pnl) OVER (PARTITION BY client, tau, theta ORDER BY trade_day
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_pnl
    FROM ({_SCORED_TRADES}), ({_UNIFORM_GRID}) WHERE client IS NOT NULL
    GROUP BY client, trade_day, tau, theta)
SELECT client, trade_day, tau, theta, day_pnl FROM daily WHERE earlier_pnl IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY client, trade_day, tau ORDER BY round(earlier_pnl, 6) DESC, theta) = 1
"""
