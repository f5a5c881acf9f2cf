"""DuckDB SQL for the curve queries.

Weights are computed directly from the Lagrange formula. The bootstrap and its Jacobian use recursive
CTEs, one pillar per step. Node indices are 1-based to match DuckDB lists.
"""

from desklens.queries.tape_sql import (
    nullify_non_finite,
    finite_or_null,
    parse_number_sql,
)

VARIANTS = ["cash_linear", "cash_avgquad", "swap_linear", "swap_avgquad"]

_RATES = ["cash_rate_pct", "swap_rate_pct"]


def _trim_whitespace(expr: str) -> str:
    return f"trim({expr}, ' ' || chr(9) || chr(13) || chr(10))"


def _parse_count(expr: str, unit_pattern: str) -> str:
    digits = (
        f"regexp_extract({_trim_whitespace(expr)}, '^([0-9]{{1,5}}){unit_pattern}$', 1)"
    )
    return f"nullif(try_cast({digits} AS INT), 0)"


def parse_tenor_sql(expr: str) -> str:
    unit = f"upper({_trim_whitespace(expr)}[-1])"
    days_per_unit = f"CASE {unit} WHEN 'D' THEN 1 WHEN 'W' THEN 7 WHEN 'M' THEN 30 WHEN 'Y' THEN 360 END"
    return f"{_parse_count(expr, '[DWMYdwmy]')} * {days_per_unit}"


def parse_frequency_sql(expr: str) -> str:
    return f"{_parse_count(expr, '[mM]?')} * 30"


def pivot_variants_sql(expr: str) -> str:
    return ", ".join(
        f"max({expr}) FILTER (variant = '{variant}') AS {variant}"
        for variant in VARIANTS
    )


def payments(swaps: str, maturity: str, period: str) -> str:
    return f"""
    SELECT * EXCLUDE (times), (t - if(payment_no = 1, 0, times[payment_no - 1])) / 360 AS accrual
    FROM (
        SELECT *, unnest(times)::INT AS t, generate_subscripts(times, 1)::INT AS payment_no
        FROM (
            SELECT *, range({period}, {maturity}, {period}) || [{maturity}] AS times FROM {swaps}))
    """


def _lagrange_weight(first_node: str) -> str:
    nodes = (f"{first_node} + {offset}" for offset in range(3))
    factors = (
        f"if(node = {m}, 1, (t - days[{m}]) / (days[node] - days[{m}]))" for m in nodes
    )
    return (
        f"if(node BETWEEN {first_node} AND {first_node} + 2, {' * '.join(factors)}, 0)"
    )


def weights_sql(times_sql: str) -> str:
    """Build SQL for the interpolation weight per input row, method and contributing node.

    ``times_sql`` must provide the ``days`` and ``t`` columns.
    """
    return f"""
    SELECT * EXCLUDE (days, n, hit, a, u),
        CASE WHEN n = 1 OR hit IS NOT NULL THEN 1
            WHEN method = 'linear' OR a = 1 THEN if(node = a, 1 - u, u)
            WHEN a = n - 1 THEN {_lagrange_weight("a - 1")}
            ELSE (1 - u) * {_lagrange_weight("a - 1")} + u * {_lagrange_weight("a")} END AS weight
    FROM (
        SELECT *, (t - days[a]) / (days[a + 1] - days[a]) AS u,
            unnest(CASE WHEN n = 1 THEN [1] WHEN hit IS NOT NULL THEN [hit] WHEN a IN (0, n) THEN []
                WHEN method = 'linear' OR a = 1 THEN [a, a + 1]
                ELSE generate_series(a - 1, least(a + 2, n)) END) AS node
        FROM (
            SELECT *, len(days) AS n, len(list_filter(days, lambda d: d < t)) AS a,
                list_position(list_transform(days, lambda d: abs(t - d) <= 1e-9), true) AS hit,
                unnest(['linear', 'avgquad']) AS method
            FROM ({times_sql})))
    """


def normalize_quotes_sql(quotes_table: str) -> str:
    return f"""
    SELECT DISTINCT curve_id, pillar, {parse_tenor_sql("tenor")} AS t_days,
        {finite_or_null("cash_rate_pct")} / 100 AS cash_rate, {finite_or_null("swap_rate_pct")} / 100 AS swap_rate
    FROM {quotes_table}
    """


_ACCRUED_COUPONS = (
    "list_sum(list_transform(coupons, lambda c: c.amount * exp(c.own * y)))"
)
_COUPON_SLOPE = (
    "list_sum(list_transform(coupons, lambda c: c.amount * c.own * exp(c.own * y)))"
)
_TRUNCATED_CURVES = (
    "(SELECT curve_id, node AS j, t_days, days[:node] AS days FROM valid)"
)


def curve_ctes_sql(quotes_sql: str) -> str:
    """Build the WITH clause defining all curve CTEs from a :func:`normalize_quotes_sql` query."""
    return f"""
    WITH RECURSIVE quotes AS (
        SELECT *, row_number() OVER curve AS node, lag(t_days) OVER curve AS previous_days
        FROM ({quotes_sql}) WINDOW curve AS (PARTITION BY curve_id ORDER BY pillar)),
    curves AS (
        SELECT curve_id, count(*)::INT AS pillars, list(t_days ORDER BY node) AS days,
            list(pillar ORDER BY node) AS pillar_ids,
            CASE WHEN bool_or(t_days IS NULL) THEN 'bad_tenor'
                WHEN bool_or(cash_rate IS NULL OR swap_rate IS NULL) THEN 'missing_rate'
                WHEN bool_or(t_days <= previous_days) THEN 'not_increasing'
                WHEN bool_or(1 + cash_rate * t_days / 360 <= 0) THEN 'bad_cash_df'
                ELSE 'ok' END AS curve_status
        FROM quotes GROUP BY curve_id),
    valid AS (FROM quotes JOIN curves USING (curve_id) WHERE curve_status = 'ok'),
    cash AS (SELECT *, 1 / (1 + cash_rate * t_days / 360) AS df FROM valid),
    cut_weights AS ({weights_sql(payments(_TRUNCATED_CURVES, "t_days", "180"))}),
    equations AS MATERIALIZED (
        SELECT curve_id, method, j, t_days, count(*) = ceil(t_days / 180) AS covered,
            list({{accrual: accrual, own: own, known: known}}) AS legs
        FROM (
            SELECT curve_id, method, j, t_days, t, accrual,
                coalesce(sum(weight) FILTER (node = j), 0) AS own,
                list({{node: node, weight: weight}}) FILTER (node < j) AS known
            FROM cut_weights GROUP BY ALL)
        GROUP BY curve_id, method, j, t_days),
    solving(curve_id, method, j, logs) AS (
        SELECT DISTINCT curve_id, method, 0::BIGINT, []::DOUBLE[] FROM equations
        UNION ALL
        SELECT curve_id, method, j, logs || [y]
        FROM (
            SELECT *, if(t_days < 180, -ln(if(growth > 0, growth, NULL)), list_reduce(
                list_resize([0e0], 40, 0e0),
                lambda y, _: y - (exp(y) - 1 + {_ACCRUED_COUPONS}) / (exp(y) + {_COUPON_SLOPE})
            )) AS y
            FROM (
                SELECT e.curve_id, e.method, e.j, e.t_days, logs,
                    1 + swap_rate * e.t_days / 360 AS growth,
                    list_transform(legs, lambda leg: {{own: leg.own, amount:
                        swap_rate * leg.accrual * exp(coalesce(list_sum(
                            list_transform(leg.known, lambda k: k.weight * logs[k.node])), 0))
                    }}) AS coupons
                FROM solving s
                JOIN equations e ON (e.curve_id, e.method, e.j) = (s.curve_id, s.method, s.j + 1)
                JOIN valid v ON v.curve_id = e.curve_id AND v.node = e.j
                WHERE covered))
        WHERE if(t_days < 180, y IS NOT NULL,
            y BETWEEN ln(1e-12) AND 0 AND abs(exp(y) - 1 + {_ACCRUED_COUPONS}) < 1e-10)),
    solved AS (
        SELECT curve_id, method, node, pillar, t_days, swap_rate, exp(logs[node]) AS df
        FROM solving JOIN valid USING (curve_id) WHERE j = pillars),
    nodes AS (
        SELECT curve_id, 'swap_' || method AS variant, method, node, pillar, t_days, df FROM solved
        UNION ALL
        SELECT curve_id, 'cash_' || method, method, node, pillar, t_days, df
        FROM (SELECT *, unnest(['linear', 'avgquad']) AS method FROM cash)),
    slopes AS MATERIALIZED (
        SELECT curve_id, method, j, sum(paid * weight) AS annuity,
            max(swap_rate) FILTER (node = j) AS rate,
            sum(paid * weight / df) FILTER (node = j) AS own,
            list({{node: node, slope: paid * weight / df}}) FILTER (node < j) AS known
        FROM (
            SELECT *, accrual
                * exp(sum(weight * ln(df)) OVER (PARTITION BY curve_id, method, j, t)) AS paid
            FROM cut_weights JOIN solved USING (curve_id, method, node))
        GROUP BY curve_id, method, j),
    deriving(curve_id, method, quote, j, earlier) AS (
        SELECT curve_id, method, node, 0::BIGINT, []::DOUBLE[] FROM solved
        UNION ALL
        SELECT s.curve_id, s.method, quote, s.j, earlier || [
            -(if(s.j = quote, annuity, 0) + rate * coalesce(list_sum(
                list_transform(known, lambda k: k.slope * earlier[k.node])), 0)) / (1 + rate * own)]
        FROM deriving d
        JOIN slopes s ON (s.curve_id, s.method, s.j) = (d.curve_id, d.method, d.j + 1)),
    jacobian AS (
        SELECT curve_id, 'swap_' || method AS variant, j AS node, quote, earlier[j] AS derivative
        FROM deriving WHERE j >= quote
        UNION ALL
        SELECT curve_id, variant, node, node, -t_days / 360 * df * df
        FROM nodes WHERE variant LIKE 'cash%')
    """


def swap_curves_sql(quotes_table: str) -> str:
    ctes = curve_ctes_sql(normalize_quotes_sql(quotes_table))
    return f"{ctes} SELECT curve_id, method, pillar, t_days, df FROM solved"


NORMALIZE_QUOTES = normalize_quotes_sql("curve_quotes")

CURVE_CTES = curve_ctes_sql(NORMALIZE_QUOTES)

_REQUEST_CTES = f"""
{CURVE_CTES},
requests AS (
    SELECT request_id, curve_id, t, days, pillar_ids,
        CASE WHEN t IS NULL THEN 'bad_time' WHEN curve_status IS NULL THEN 'unknown_curve'
            WHEN curve_status <> 'ok' THEN 'bad_curve'
            WHEN pillars > 1 AND (t < days[1] - 1e-9 OR t > days[-1] + 1e-9) THEN 'out_of_range'
            ELSE 'ok' END AS status
    FROM (SELECT DISTINCT request_id, curve_id, {finite_or_null("t_days")} AS t FROM discount_requests)
    LEFT JOIN curves USING (curve_id)),
request_weights AS ({weights_sql("FROM requests WHERE status = 'ok'")}),
answers AS (
    SELECT *, exp(sum(weight * ln(df)) OVER (PARTITION BY request_id, variant)) AS answer
    FROM request_weights JOIN nodes USING (curve_id, method, node))
"""

_CASE_LINES = f"""list_transform(
    list_filter(string_split(if(body[1] = chr(65279), body[2:], body), chr(10)),
        lambda line: {_trim_whitespace("replace(line, ',', '')")} <> ''),
    lambda line: list_transform(string_split(line, ','), lambda field: {_trim_whitespace("field")}))"""

RATE_FILE_INGEST = f"""
WITH counted AS (
    SELECT *, if(regexp_full_match(lines[1][1], '[0-9]+'), try_cast(lines[1][1] AS INT), NULL) AS n
    FROM (SELECT file_id, {_CASE_LINES} AS lines FROM rate_files)),
typed AS (
    SELECT file_id, pillar::INT AS pillar, {parse_tenor_sql("quote[1]")} AS t_days,
        {parse_number_sql("quote[2]")} / 100 AS cash_rate, {parse_number_sql("quote[3]")} / 100 AS swap_rate,
        {parse_number_sql("asked[1]")} AS query_days, {parse_number_sql("swap[1]")} / 100 AS fixed_rate,
        {parse_tenor_sql("swap[2]")} AS maturity_days, {parse_frequency_sql("swap[3]")} AS fixed_days,
        {parse_frequency_sql("swap[4]")} AS float_days
    FROM (
        SELECT file_id, unnest(range(n)) AS pillar, unnest(lines[2:n + 1]) AS quote,
            lines[n + 2] AS asked, lines[n + 3] AS swap
        FROM counted WHERE n <= len(lines) - 3))
FROM typed WHERE file_id NOT IN (
    SELECT file_id FROM typed
    QUALIFY t_days <= lag(t_days) OVER (PARTITION BY file_id ORDER BY pillar)
        OR t_days + cash_rate + swap_rate + query_days + fixed_rate
            + maturity_days + fixed_days + float_days IS NULL)
"""

VALIDATE_CURVES = f"""
{CURVE_CTES}
SELECT curve_id, pillars, curve_status AS status, if(status = 'ok', days[1], NULL) AS first_day,
    if(status = 'ok', days[-1], NULL) AS last_day
FROM curves
"""

QUOTE_TICK_UPSERT = f"""
SELECT curve_id, pillar, tenor, coalesce(cash, cash_rate_pct) AS cash_rate_pct,
    coalesce(swap, swap_rate_pct) AS swap_rate_pct, coalesce(ticks, 0) AS ticks, updated_at
FROM (SELECT DISTINCT * FROM ({nullify_non_finite("curve_quotes", _RATES)}))
LEFT JOIN (
    SELECT curve_id, pillar, count(DISTINCT tick_id) AS ticks, max(quoted_at) AS updated_at,
        last(cash_rate_pct ORDER BY quoted_at, tick_id) FILTER (cash_rate_pct IS NOT NULL) AS cash,
        last(swap_rate_pct ORDER BY quoted_at, tick_id) FILTER (swap_rate_pct IS NOT NULL) AS swap
    FROM ({nullify_non_finite("quote_ticks", _RATES)})
    WHERE cash_rate_pct IS NOT NULL OR swap_rate_pct IS NOT NULL
    GROUP BY curve_id, pillar) USING (curve_id, pillar)
"""

CASH_CURVES = f"""
{CURVE_CTES}
SELECT curve_id, pillar, t_days, df, ln(df) AS log_df, -t_days / 360 * df * df AS ddf_drate
FROM cash
"""

SWAP_CURVES = swap_curves_sql("curve_quotes")

SWAP_CURVE_FAILURES = f"""
{CURVE_CTES}
SELECT curve_id, method, pillar_ids[j] AS pillar,
    CASE WHEN t_days < 180 THEN 'discount_factor_not_positive'
        WHEN NOT covered THEN 'payment_before_first_pillar' ELSE 'no_root' END AS reason
FROM (SELECT curve_id, method, max(j) + 1 AS j FROM solving GROUP BY curve_id, method)
JOIN equations USING (curve_id, method, j) JOIN curves USING (curve_id)
"""

SWAP_JACOBIAN = f"""
{CURVE_CTES}
SELECT curve_id, variant[6:] AS method, pillar_ids[node] AS pillar,
    pillar_ids[quote] AS quote_pillar, derivative
FROM jacobian JOIN curves USING (curve_id) WHERE variant LIKE 'swap%'
"""

_QUOTED_SWAPS = """(
    SELECT curve_id, pillar AS quoted, swap_rate AS rate, t_days AS maturity, days
    FROM valid WHERE t_days >= 180)"""

CURVE_REPRICING_CHECK = f"""
{CURVE_CTES}
SELECT curve_id, method, quoted AS pillar, 100 * rate AS quoted_rate_pct,
    100 * (1 - arg_max(factor, t)) / sum(accrual * factor) AS implied_rate_pct,
    abs(implied_rate_pct - quoted_rate_pct) > 0.0001 AS off_quote
FROM (
    SELECT curve_id, method, quoted, rate, t, accrual, exp(sum(weight * ln(df))) AS factor
    FROM ({weights_sql(payments(_QUOTED_SWAPS, "maturity", "180"))})
    JOIN solved USING (curve_id, method, node) GROUP BY ALL)
GROUP BY curve_id, method, quoted, rate
"""

CURVE_SEGMENT_LOOKUP = f"""
{_REQUEST_CTES}
SELECT request_id, status, pillar_ids[start] AS left_pillar,
    pillar_ids[start + (len(days) > 1)::INT] AS right_pillar
FROM (
    SELECT *, CASE WHEN status <> 'ok' THEN NULL WHEN len(days) = 1 THEN 1
        ELSE list_position(list_transform(days[2:], lambda d: d + 1e-9 >= t), true) END AS start
    FROM requests)
"""

INTERPOLATION_WEIGHTS = f"""
{_REQUEST_CTES} SELECT request_id, method, pillar_ids[node] AS pillar, weight FROM request_weights
"""

DISCOUNT_FACTORS = f"""
{_REQUEST_CTES}
SELECT request_id, requests.status, {pivot_variants_sql("answer")}
FROM requests LEFT JOIN answers USING (request_id) GROUP BY request_id, requests.status
"""

DISCOUNT_SENSITIVITY = f"""
{_REQUEST_CTES}
SELECT request_id, variant, pillar, answer * weight / df AS sensitivity FROM answers
"""
