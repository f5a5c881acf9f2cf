"""DuckDB SQL for the swap queries. Book-level estimates sum the per-quote contributions."""

from desklens.queries.curves_sql import (
    NORMALIZE_QUOTES,
    QUOTE_TICK_UPSERT,
    RATE_FILE_INGEST,
    pivot_variants_sql,
    curve_ctes_sql,
    parse_frequency_sql,
    normalize_quotes_sql,
    payments,
    parse_tenor_sql,
    weights_sql,
)
from desklens.queries.tape_sql import finite_or_null

_TERMS = f"""
SELECT swap_id, curve_id, book, coalesce({finite_or_null("notional")}, 100) AS notional,
    {finite_or_null("fixed_rate_pct")} / 100 AS fixed_rate, {parse_tenor_sql("maturity")} AS maturity_days,
    {parse_frequency_sql("fixed_freq")} AS fixed_days, {parse_frequency_sql("float_freq")} AS float_days
FROM swaps
"""
_INVALID_TERMS_CONDITION = (
    "fixed_rate + maturity_days + fixed_days + float_days IS NULL"
)


def _swap_ctes_sql(quotes: str = NORMALIZE_QUOTES, terms: str = _TERMS) -> str:
    """Build the WITH clause defining the curve, swap valuation and risk CTEs."""
    schedules = payments(
        "(FROM checked WHERE status = 'ok')", "maturity_days", "fixed_days"
    )
    return f"""
    {curve_ctes_sql(quotes)},
    checked AS (
        SELECT t.*, days,
            CASE WHEN {_INVALID_TERMS_CONDITION} THEN 'bad_terms' WHEN curve_status IS NULL THEN 'unknown_curve'
                WHEN curve_status <> 'ok' THEN 'bad_curve'
                WHEN pillars > 1
                    AND (least(fixed_days, maturity_days) < days[1] OR maturity_days > days[-1])
                    THEN 'out_of_range'
                ELSE 'ok' END AS status
        FROM ({terms}) t LEFT JOIN curves USING (curve_id)),
    flows AS (
        SELECT *, exp(sum(weight * ln(df)) OVER (PARTITION BY swap_id, variant, t)) AS factor
        FROM ({weights_sql(schedules)}) JOIN nodes USING (curve_id, method, node)),
    priced AS (
        SELECT swap_id, curve_id, book, variant, sum(accrual * factor) AS annuity,
            notional * (1 - arg_max(factor, t) - fixed_rate * annuity) AS pv,
            100 * (1 - arg_max(factor, t)) / annuity AS par_rate_pct
        FROM (SELECT DISTINCT ON (swap_id, variant, t) * FROM flows)
        GROUP BY swap_id, curve_id, book, variant, notional, fixed_rate),
    node_risks AS (
        SELECT swap_id, curve_id, variant, node, pillar,
            sum(-notional * ((t = maturity_days)::INT + fixed_rate * accrual)
                * factor * weight / df) AS node_risk
        FROM flows GROUP BY ALL),
    quote_risks AS (
        SELECT swap_id, curve_id, book, variant, pillar, t_days, coalesce(risk, 0) AS risk
        FROM priced JOIN nodes USING (curve_id, variant)
        LEFT JOIN (
            SELECT swap_id, variant, quote AS node, 0.01 * sum(node_risk * derivative) AS risk
            FROM node_risks JOIN jacobian USING (curve_id, variant, node)
            GROUP BY swap_id, variant, quote) USING (swap_id, variant, node))
    """


def _linear_pv_sql(quotes: str, label_expr: str) -> str:
    ctes = _swap_ctes_sql(normalize_quotes_sql(f"({quotes})"))
    return f"""(
    {ctes} SELECT {label_expr}, swap_id, pv AS new_pv FROM priced WHERE variant = 'swap_linear')
    """


def _shifted_pv_sql(shift_bp: int) -> str:
    shifted_rate = f"swap_rate_pct + {shift_bp} / 100 AS swap_rate_pct"
    quotes = f"SELECT * REPLACE ({shifted_rate}) FROM curve_quotes"
    return _linear_pv_sql(quotes, f"{shift_bp} AS shift_bp")


_SWAP_CTES = _swap_ctes_sql()

VALIDATE_SWAPS = f"{_SWAP_CTES} SELECT * EXCLUDE (curve_id, book, days) FROM checked"

PAYMENT_SCHEDULES = f"""
SELECT swap_id, payment_no, t AS t_days, accrual, notional * fixed_rate * accrual AS fixed_amount
FROM ({payments(f"(FROM ({_TERMS}) WHERE NOT ({_INVALID_TERMS_CONDITION}))", "maturity_days", "fixed_days")})
"""

SWAP_BOOK_VALUATION = (
    f"{_SWAP_CTES} SELECT swap_id, variant, annuity, pv, par_rate_pct FROM priced"
)

SWAP_NODE_RISK = (
    f"{_SWAP_CTES} SELECT swap_id, variant, pillar, node_risk FROM node_risks"
)

SWAP_QUOTE_RISK = (
    f"{_SWAP_CTES} SELECT swap_id, variant, pillar, t_days, risk FROM quote_risks"
)

BOOK_RISK_LADDER = f"""
{_SWAP_CTES}
SELECT book, variant, t_days, count(*) AS swap_count, sum(risk) AS net_risk,
    sum(abs(risk)) AS gross_risk
FROM quote_risks GROUP BY book, variant, t_days
"""

VALUATION_METHOD_GAPS = f"""
{_SWAP_CTES}
SELECT swap_id, book,
    row_number() OVER (
        PARTITION BY book ORDER BY round(max(pv) - min(pv), 2) DESC, swap_id)::INT AS gap_rank,
    min(pv) AS min_pv, max(pv) AS max_pv, max_pv - min_pv AS gap
FROM priced GROUP BY swap_id, book HAVING count(*) = 4 QUALIFY gap_rank <= 10
"""

CURVE_SHIFT_REVALUATION = f"""
SELECT book, shift_bp, count(*) AS swap_count, sum(pv) AS base_pv, sum(new_pv) AS shifted_pv,
    shift_bp / 100 * sum(total_risk) AS predicted_change
FROM (
    {_SWAP_CTES}
    SELECT swap_id, priced.book, pv, sum(risk) AS total_risk
    FROM priced JOIN quote_risks USING (swap_id, variant)
    WHERE variant = 'swap_linear' GROUP BY ALL)
JOIN ({" UNION ALL ".join(map(_shifted_pv_sql, (-100, -25, 25, 100)))}) USING (swap_id)
GROUP BY book, shift_bp
"""

BOOK_PNL_EXPLAIN = f"""
SELECT book, count(*) AS swap_count, sum(pv) AS opening_pv, sum(new_pv) AS closing_pv,
    sum(explained) AS explained_pnl
FROM (
    {_SWAP_CTES}
    SELECT swap_id, priced.book, pv, sum(risk * (swap_rate_pct - 100 * swap_rate)) AS explained
    FROM priced JOIN quote_risks USING (swap_id, curve_id, variant)
    JOIN valid USING (curve_id, pillar) JOIN ({QUOTE_TICK_UPSERT}) USING (curve_id, pillar)
    WHERE variant = 'swap_linear' GROUP BY ALL)
JOIN {_linear_pv_sql(QUOTE_TICK_UPSERT, "'close' AS moment")} USING (swap_id)
GROUP BY book
"""

_CASE_QUOTES = f"SELECT file_id AS curve_id, * FROM ({RATE_FILE_INGEST})"
_CASE_SWAPS = """
SELECT curve_id AS swap_id, curve_id, '' AS book, 100 AS notional, fixed_rate, maturity_days,
    fixed_days, float_days
FROM quotes WHERE node = 1
"""

SWAP_VALUATION_REPORT = f"""
{_swap_ctes_sql(_CASE_QUOTES, _CASE_SWAPS)},
cells AS (
    SELECT curve_id AS file_id, 1 AS line_no, 'df' AS item, variant,
        exp(sum(weight * ln(df))) AS cell
    FROM ({weights_sql("SELECT curve_id, days, query_days AS t FROM valid WHERE node = 1")})
    JOIN nodes USING (curve_id, method, node) GROUP BY curve_id, variant
    UNION ALL SELECT swap_id, 2, 'pv', variant, pv FROM priced
    UNION ALL SELECT swap_id, 3, 'par_rate_pct', variant, par_rate_pct FROM priced
    UNION ALL SELECT swap_id, pillar + 4, 'risk', variant, risk FROM quote_risks)
SELECT file_id, line_no, item, {pivot_variants_sql("cell")}
FROM cells
WHERE file_id IN (SELECT file_id FROM cells WHERE line_no <= 2 GROUP BY ALL HAVING count(*) = 8)
GROUP BY file_id, line_no, item
"""

_PROJECTABLE_SWAPS = """(
    FROM checked
    WHERE status = 'ok' AND (len(days) = 1 OR least(float_days, maturity_days) >= days[1]))
"""
_BOTH_LEGS = " UNION ALL ".join(
    f"SELECT *, '{leg}' AS leg FROM ({payments(_PROJECTABLE_SWAPS, 'maturity_days', f'{leg}_days')})"
    for leg in ("fixed", "float")
)

BOOK_CASHFLOW_PROJECTION = f"""
{_SWAP_CTES},
discounted AS (
    SELECT swap_id, book, variant, leg, t, notional, fixed_rate, accrual,
        exp(sum(weight * ln(df))) AS factor
    FROM ({weights_sql(_BOTH_LEGS)}) JOIN nodes USING (curve_id, method, node) GROUP BY ALL),
amounts AS (
    SELECT *, if(leg = 'fixed', notional * fixed_rate * accrual, 0) AS paid,
        if(leg = 'float', notional * (lag(factor, 1, 1) OVER resets / factor - 1), 0) AS received
    FROM discounted WINDOW resets AS (PARTITION BY swap_id, variant, leg ORDER BY t))
SELECT book, variant, ceil(t / 30)::INT AS month_no, count(DISTINCT swap_id) AS swap_count,
    sum(paid) AS fixed_amount, sum(received) AS float_amount,
    sum((received - paid) * factor) AS net_pv
FROM amounts GROUP BY ALL
"""
