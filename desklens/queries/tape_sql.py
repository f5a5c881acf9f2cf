"""DuckDB SQL for the tape queries, plus fragments shared with the other SQL modules."""

TAUS = [5, 10, 15, 20, 25, 30]
MID_COLUMNS = [f"m{tau}" for tau in TAUS]
NUMERIC_COLUMNS = ["volume", "trade_price", "m0", "spread", *MID_COLUMNS]
TRADE_COLUMNS_SQL = ", ".join(
    ["instrument", "trade_date", "trade_time", "client", "side", *NUMERIC_COLUMNS]
)

_HEADER = ["Date", "time", "Name", "Side", "Volume", "Trade Price", "M0", "Spread"]
_HEADER += [mid.upper() for mid in MID_COLUMNS]
_CSV_FIELD_PATTERN = """(?:"(?:[^"]|"")*"|[^",][^,]*|)"""


def finite_or_null(value: str) -> str:
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def nullify_non_finite(table: str, columns: list[str]) -> str:
    return f"SELECT * REPLACE ({', '.join(f'{finite_or_null(c)} AS {c}' for c in columns)}) FROM {table}"


def parse_date_sql(text: str) -> str:
    return f"""CASE
        WHEN regexp_full_match({text}, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}')
            THEN try_strptime({text}, '%d-%m-%Y')
        WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            THEN try_strptime({text}, '%Y-%m-%d')
        END::DATE"""


def parse_time_sql(text: str) -> str:
    pattern = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_cast({text} AS TIME) END"


def parse_number_sql(text: str) -> str:
    pattern = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
    value = finite_or_null(f"try_cast({text} AS DOUBLE)")
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN {value} END"


def by_horizon(trades: str) -> str:
    return f"""
    SELECT *, side * (mid_tau - trade_price) AS markout, volume * markout AS pnl,
        coalesce(markout < 0, false)::INT AS adverse
    FROM (SELECT *, unnest({TAUS}) AS tau, unnest([{", ".join(MID_COLUMNS)}]) AS mid_tau FROM ({trades}))
    """


def _split_csv_line_sql(line: str) -> str:
    unquoted_field = """if(f[1] = '"', replace(f[2:-2], '""', '"'), f)"""
    return f"""CASE WHEN regexp_full_match({line}, '{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*') THEN list_transform(
        regexp_extract_all({line} || ',', '({_CSV_FIELD_PATTERN}),', 1), lambda f: nullif({unquoted_field}, ''))
        END"""


def _validate_files_sql(files: str) -> str:
    return f"""
    SELECT *, list_filter({_HEADER}, lambda name: NOT list_contains(header, name)) AS absent,
        CASE WHEN coalesce(text, '') = '' THEN 'empty'
            WHEN NOT list_has_all(header, {_HEADER}) THEN 'missing_columns' ELSE 'ok' END AS status
    FROM (
        SELECT *, coalesce({_split_csv_line_sql("lines[1]")}, []) AS header
        FROM (
            SELECT *, if(body[1] = chr(65279), body[2:], body) AS text,
                string_split(replace(text, chr(13) || chr(10), chr(10)), chr(10)) AS lines
            FROM {files}))
    """


def validate_lines_sql(files: str) -> str:
    raw_fields = [f"fields[list_position(header, '{column}')]" for column in _HEADER]
    numeric_fields = dict(zip(NUMERIC_COLUMNS, raw_fields[4:]))
    return f"""
    SELECT file_id, line_no, instrument, {parse_date_sql(raw_fields[0])} + {parse_time_sql(raw_fields[1])} AS ts,
        {raw_fields[2]} AS client,
        if(regexp_full_match({raw_fields[3]}, '[+-]?[0-9]+'), try_cast({raw_fields[3]} AS INT), NULL) AS side,
        {", ".join(f"{parse_number_sql(field)} AS {column}" for column, field in numeric_fields.items())},
        coalesce(len(fields) = len(header) AND ts IS NOT NULL
            AND (side IS NULL) = ({raw_fields[3]} IS NULL)
            AND {" AND ".join(f"({column} IS NULL) = ({field} IS NULL)" for column, field in numeric_fields.items())},
            false) AS accepted
    FROM (
        SELECT *, {_split_csv_line_sql("line")} AS fields
        FROM (
            SELECT file_id, instrument, header, unnest(lines) AS line,
                generate_subscripts(lines, 1)::INT AS line_no
            FROM ({_validate_files_sql(files)}) WHERE status = 'ok')
        WHERE line_no > 1 AND line <> '')
    """


CLEAN_TRADES = nullify_non_finite("trades", NUMERIC_COLUMNS)

TRADES_WITH_PARSED_TS = f"""
SELECT *, {parse_date_sql("trade_date")} AS trade_day, trade_day + {parse_time_sql("trade_time")} AS ts
FROM ({CLEAN_TRADES})
"""

TRADES_WITH_VALID_TS = f"SELECT * FROM ({TRADES_WITH_PARSED_TS}) WHERE ts IS NOT NULL"

SERIES_WINDOW = "series AS (PARTITION BY instrument, trade_day ORDER BY ts, trade_id)"


def _date_split_sql(order_by: str) -> str:
    return f"""
    SELECT trade_day, date_rank::INT AS date_rank,
        CASE WHEN date_rank <= 3 * n // 5 THEN 'train'
            WHEN date_rank <= 4 * n // 5 THEN 'validation' ELSE 'test' END AS split,
        trades
    FROM (
        SELECT trade_day, count(*) AS trades, row_number() OVER (ORDER BY {order_by}) AS date_rank,
            count(*) OVER () AS n
        FROM ({TRADES_WITH_VALID_TS}) GROUP BY trade_day)
    """


DATE_SPLIT = _date_split_sql("trade_day")

DATE_SPLIT_TEXT_ORDER = _date_split_sql("strftime(trade_day, '%d-%m-%Y')")

SPLIT_TRADES = f"SELECT t.*, split FROM ({TRADES_WITH_VALID_TS}) t JOIN ({DATE_SPLIT}) USING (trade_day)"

TRADE_CSV_INGEST = f"""
SELECT * EXCLUDE (accepted) FROM ({validate_lines_sql("trade_files")}) WHERE accepted
"""

TRADE_FILE_AUDIT = f"""
SELECT file_id, status,
    if(status = 'missing_columns', array_to_string(absent, ','), NULL) AS missing_columns,
    coalesce(accepted, 0) AS accepted_lines, coalesce(rejected, 0) AS rejected_lines,
    min(file_id) OVER (PARTITION BY instrument, body) AS first_file_id
FROM ({_validate_files_sql("trade_files")})
LEFT JOIN (
    SELECT file_id, count(*) FILTER (accepted) AS accepted,
        count(*) FILTER (NOT accepted) AS rejected
    FROM ({validate_lines_sql("trade_files")}) GROUP BY file_id) USING (file_id)
"""

TRADE_TAPE_LOAD = f"""
SELECT trade_id, instrument, 'ok' AS status, trade_day, ts, row_number() OVER series AS seq
FROM ({TRADES_WITH_VALID_TS}) WINDOW {SERIES_WINDOW}
UNION ALL
SELECT trade_id, instrument, if(trade_day IS NULL, 'bad_date', 'bad_time'), NULL, NULL, NULL
FROM ({TRADES_WITH_PARSED_TS}) WHERE ts IS NULL
"""

TRADE_CHANGE_MERGE = f"""
WITH deciding AS (
    SELECT * FROM trade_changes WHERE change_kind IN ('book', 'amend', 'cancel')
    QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT trade_id, {TRADE_COLUMNS_SQL}, change_id FROM deciding WHERE change_kind <> 'cancel'
UNION ALL
SELECT trade_id, {TRADE_COLUMNS_SQL}, NULL FROM trades ANTI JOIN deciding USING (trade_id)
"""

CLIENT_TOTALS_REFRESH = f"""
SELECT client, tau, count(*) AS trades, sum(adverse)::BIGINT AS adverse_trades,
    count(pnl) AS pnl_trades, coalesce(sum(pnl), 0) AS total_pnl
FROM ({by_horizon(nullify_non_finite(f"({TRADE_CHANGE_MERGE})", NUMERIC_COLUMNS))})
WHERE client IS NOT NULL GROUP BY client, tau
"""

_TRADE_VERSIONS = f"""
SELECT *, {parse_date_sql("trade_date")} AS trade_day, {parse_time_sql("trade_time")} IS NOT NULL AS has_time
FROM (
    SELECT trade_id, {TRADE_COLUMNS_SQL}, received_at AS known_at, NULL AS change_id, 'book' AS change_kind
    FROM trades
    UNION ALL
    SELECT trade_id, {TRADE_COLUMNS_SQL}, changed_at, change_id, change_kind FROM trade_changes
    WHERE change_kind IN ('book', 'amend', 'cancel'))
"""


def _merged_pnl_by_date_sql(as_of_condition: str) -> str:
    active_trades = f"""(
    FROM ({_TRADE_VERSIONS}), (SELECT DISTINCT trade_day AS view_day FROM ({_TRADE_VERSIONS})) WHERE {as_of_condition}
    QUALIFY 1 = row_number() OVER (
        PARTITION BY view_day, trade_id ORDER BY change_id IS NULL, known_at DESC, change_id DESC))
    WHERE change_kind <> 'cancel' AND trade_day = view_day AND has_time
    """
    markouts = by_horizon(nullify_non_finite(active_trades, NUMERIC_COLUMNS))
    join_keys = "trade_day, [client] AS named, tau, trade_id"
    return f"SELECT {join_keys}, ifnull(pnl, 0) AS pnl FROM ({markouts})"


PNL_RESTATEMENT_REPORT = f"""
SELECT trade_day, named[1] AS client, tau,
    count(a.pnl) AS first_trades, ifnull(sum(a.pnl), 0) AS first_pnl,
    ifnull(sum(z.pnl) FILTER (a.pnl IS NULL), 0) AS added_pnl,
    ifnull(sum(a.pnl) FILTER (z.pnl IS NULL), 0) AS removed_pnl,
    ifnull(sum(z.pnl - a.pnl), 0) AS amended_pnl,
    count(z.pnl) AS final_trades, ifnull(sum(z.pnl), 0) AS final_pnl
FROM ({_merged_pnl_by_date_sql("known_at < view_day + 1")}) a
FULL JOIN ({_merged_pnl_by_date_sql("true")}) z USING (trade_day, named, tau, trade_id)
GROUP BY trade_day, named, tau
"""

TRADE_MARKOUTS = f"""
SELECT trade_id, tau, client, tau / 30 AS tau_scaled, mid_tau, markout, pnl, adverse
FROM ({by_horizon(CLEAN_TRADES)})
"""

TRADE_SLICE = f"""
SELECT trade_id, instrument, client, ts, side, volume, trade_price, m20 AS mid_tau
FROM ({SPLIT_TRADES})
WHERE split = 'validation' AND client = (
    SELECT client FROM trades WHERE client IS NOT NULL
    GROUP BY client ORDER BY count(*) DESC, client LIMIT 1)
"""
