"""Small input tables with frequent data quality issues and a hot key holding a third of the rows.

All names, prices and file bodies are synthetic and intentionally corrupted.
"""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from desklens.functions.markouts import FUTURE_MID_COLUMNS
from desklens.sources.tables import table_path
from desklens.sources.trade_files import HEADER_NAMES
from tests.support import make_arrow_table

MISSING_VALUES = [None, math.nan, math.inf, -math.inf]
EDGE_CASE_VOLUMES = [*MISSING_VALUES, 0.0, -0.0, -1.0, -7.0, 0.25]
CLIENTS = [
    "A",
    "a",
    "A ",
    "",
    None,
    "é",
    "é",
    "Ａ",
    "\U0001f600",
    'x,"y"',
    "two\nlines",
]
BAD_DATES = [
    None,
    "",
    "29-02-2026",
    "2026-3-09",
    " 09-03-2026",
    "09-03-2026\n",
    "２０２６-03-09",
]
BAD_TIMES = [None, "", "24:00:00", "9:00:00", "09:00:60", "09:00:00 ", "09:00:00.5"]
TENOR_GRIDS = [
    ["1D", "1W", "1M", "3M", "6M", "1Y", "2Y", "5Y", "10Y", "20Y", "30Y"],
    ["2w", "100D", "200d", " 13m\t", "3y", "7Y"],
    ["6M", "9M", "18M"],
    ["1Y", "2Y", "5Y"],
    ["1M", "5Y"],
    ["3Y"],
    ["1M"],
]
MATURITIES = ["10D", "400D", "6M", "18m", "3Y", "7Y", "27Y", "30Y"]
BAD_TENORS = [None, "", "M", "0D", "1.5Y", "6 M", "000001D", "-1Y", "６M", "12M", "1Y"]
BAD_NUMBERS = ["", "NaN", "inf", "1e999", "1d", "0x10", " 1", "1.2.3", "--1", ".", "٣"]
START_TIME = datetime(2026, 3, 2)


class _EdgeCaseRandom(random.Random):
    def mostly(self, default, edge_cases: list, edge_case_rate: float = 0.08):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def moment(self) -> datetime:
        return START_TIME + timedelta(seconds=self.randrange(20))

    def with_repeats(self, rows: list) -> list:
        rows = rows + self.sample(rows, len(rows) // 10) + [rows[0]] * (len(rows) // 2)
        self.shuffle(rows)
        return rows


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    for name, rows in generate_edge_case_rows(seed).items():
        pq.write_table(make_arrow_table(name, rows), table_path(output_dir, name))


def generate_edge_case_rows(seed: int) -> dict[str, list]:
    rng = _EdgeCaseRandom(seed)
    ids = rng.sample(range(-300, 3000), 900)
    fields = [_random_trade_fields(rng) for _ in range(840)]
    fields += rng.sample(fields, 30) + [fields[0]] * 30
    quotes = [
        quote for curve_id in range(40) for quote in _random_curve_quotes(rng, curve_id)
    ]
    return {
        "trades": [
            {"trade_id": id_, **trade, "received_at": rng.moment()}
            for id_, trade in zip(ids, fields)
        ],
        "trade_changes": rng.with_repeats(
            [_change(rng, id_, ids[:60]) for id_ in range(200)]
        ),
        "trade_files": _make_file_rows(
            [_random_trade_file(rng) for _ in range(60)], rng
        ),
        "score_requests": rng.with_repeats(
            [_random_request(rng, id_) for id_ in range(80)]
        ),
        "market_states": [_random_quote_state(rng, id_) for id_ in range(300)],
        "fill_scenarios": [
            (7, 0.9, 1.0, 1e-4),
            (-3, 1.5, 0.0, 0.0),
            (2**40, 0.2, -0.8, 1e-3),
            (9, 0.0, 2.0, 1e-5),
            (10, math.nan, 2.0, 1e-5),
            (11, 0.5, 2.0, math.inf),
        ],
        "curve_quotes": rng.with_repeats(quotes),
        "quote_ticks": rng.with_repeats(
            [_random_tick(rng, id_, quotes) for id_ in range(300)]
        ),
        "swaps": [_random_swap(rng, id_) for id_ in range(300)],
        "discount_requests": rng.with_repeats(
            [_random_time_request(rng, id_) for id_ in range(400)]
        ),
        "rate_files": _make_file_rows([_random_rate_file(rng) for _ in range(80)], rng),
    }


def _random_trade_fields(rng: _EdgeCaseRandom) -> dict:
    is_hot_key = rng.random() < 0.4
    day = (
        date(2026, 3, 18)
        if is_hot_key
        else date(2026, 2, 24) + timedelta(days=2 * rng.randrange(13))
    )
    time_parts = ([0, 2, 9, 23], [0, 14, 15, 59], [0, 59])
    trade_time = ":".join(f"{rng.choice(values):02}" for values in time_parts)
    mid = 100 + rng.randrange(-20, 21) / 256
    side = rng.choice([1, -1])
    spread = rng.randrange(1, 16) / 256
    return {
        "instrument": "HOT" if is_hot_key else rng.choice(["X", "x", ""]),
        "trade_date": rng.mostly(
            day.strftime(rng.choice(["%d-%m-%Y", "%Y-%m-%d"])), BAD_DATES
        ),
        "trade_time": rng.mostly(trade_time, BAD_TIMES),
        "client": rng.mostly("Big", [*CLIENTS, f"only on {day}"], 0.6),
        "side": rng.mostly(side, [None, 0, 2]),
        "volume": rng.mostly(float(rng.randrange(1, 400)), EDGE_CASE_VOLUMES),
        "trade_price": rng.mostly(mid - side * spread / 2, MISSING_VALUES),
        "m0": rng.mostly(mid, [*MISSING_VALUES, 0.0, -1.0], 0.02),
        "spread": rng.mostly(spread, [*MISSING_VALUES, 0.0, -spread]),
        **{
            name: rng.mostly(mid + rng.randrange(-24, 25) / 512, MISSING_VALUES)
            for name in FUTURE_MID_COLUMNS
        },
    }


def _change(rng: _EdgeCaseRandom, change_id: int, known_trade_ids: list[int]) -> dict:
    return {
        "change_id": change_id,
        "trade_id": rng.mostly(rng.choice(known_trade_ids), [9001, 9002, 9003], 0.2),
        "changed_at": rng.moment(),
        "change_kind": rng.mostly(
            rng.choice(["book", "amend", "cancel"]), [None, "Amend", ""]
        ),
        **_random_trade_fields(rng),
    }


def _random_request(rng: _EdgeCaseRandom, request_id: int) -> dict:
    fields = {
        name: rng.mostly(value, [None], 0.3)
        for name, value in _random_trade_fields(rng).items()
    }
    horizons = {
        name: rng.choice([None, None, 5, 20, 30, 7]) for name in ("tau", "horizon")
    }
    return {"request_id": request_id, **fields, **horizons}


def _random_quote_state(rng: _EdgeCaseRandom, state_id: int) -> tuple:
    inventory = rng.mostly(
        rng.uniform(-900, 900), [*MISSING_VALUES, 75.0, -75.0, 0.0], 0.3
    )
    sigma = rng.mostly(rng.uniform(0, 0.004), [*MISSING_VALUES, 0.0, -1.0, 0.02], 0.3)
    alpha, eta = (
        rng.mostly(rng.random(), [*MISSING_VALUES, -1.0, 2.0], 0.3) for _ in range(2)
    )
    return state_id, inventory, sigma, alpha, eta


def _random_curve_quotes(rng: _EdgeCaseRandom, curve_id: int) -> list[tuple]:
    base_rate = rng.uniform(0.1, 6)
    corruption_rate = 0.0 if curve_id < 2 * len(TENOR_GRIDS) else 0.04
    return [
        (
            curve_id,
            3 * index - 5,
            rng.mostly(tenor, BAD_TENORS, corruption_rate),
            rng.mostly(
                base_rate - 0.5 + 0.03 * index,
                [*MISSING_VALUES, -40000.0],
                corruption_rate,
            ),
            rng.mostly(
                base_rate + 0.02 * index,
                [*MISSING_VALUES, 0.0, -0.4, 300.0, -40000.0],
                2 * corruption_rate,
            ),
        )
        for index, tenor in enumerate(TENOR_GRIDS[curve_id % len(TENOR_GRIDS)])
    ]


def _random_curve_id(rng: _EdgeCaseRandom) -> int | None:
    return rng.mostly(0, [None, *range(43)], 0.65)


def _random_tick(rng: _EdgeCaseRandom, tick_id: int, quotes: list[tuple]) -> tuple:
    curve_id, pillar, _, *rates = rng.mostly(rng.choice(quotes), quotes[:1], 0.33)
    base_rates = (
        rate if rate is not None and abs(rate) < 10 else 3.0 for rate in rates
    )
    new_rates = (
        rng.mostly(rate + rng.uniform(-0.05, 0.05), MISSING_VALUES, 0.4)
        for rate in base_rates
    )
    return (
        tick_id,
        rng.mostly(curve_id, [77]),
        rng.mostly(pillar, [99]),
        rng.moment(),
        *new_rates,
    )


def _random_swap(rng: _EdgeCaseRandom, swap_id: int) -> tuple:
    def random_frequency() -> str | None:
        return rng.mostly(
            rng.choice(["1m", "3", "6M", " 7m ", "12m"]), [None, "0m", "1Y"]
        )

    return (
        swap_id,
        _random_curve_id(rng),
        rng.mostly("main", [None, "", "Main", "rare"], 0.6),
        rng.mostly(rng.uniform(-500, 500), [*MISSING_VALUES, 0.0]),
        rng.mostly(rng.uniform(0, 7), [*MISSING_VALUES, 0.0, -1.0]),
        rng.mostly(rng.choice(MATURITIES), BAD_TENORS),
        random_frequency(),
        random_frequency(),
    )


def _random_time_request(rng: _EdgeCaseRandom, request_id: int) -> tuple:
    pillar = rng.choice([1, 30, 180, 360, 540, 10800])
    near_pillar = pillar + rng.choice([0, 5e-10, -5e-10, 1e-7, -1e-7])
    time = rng.choice([near_pillar, rng.uniform(-5, 600), rng.uniform(0, 11000)])
    return request_id, _random_curve_id(rng), rng.mostly(time, MISSING_VALUES)


def _make_file_rows(bodies: list[str], rng: _EdgeCaseRandom) -> list[dict]:
    bodies = [*bodies, *bodies[:10], *[bodies[0]] * 20, None, None, "", "\ufeff", "\n"]
    return [
        {
            "file_id": file_id,
            "instrument": rng.choice(["X", "Y"]),
            "file_name": f"{file_id}.csv",
            "body": body,
            "received_at": rng.moment(),
        }
        for file_id, body in zip(rng.sample(range(1000), len(bodies)), bodies)
    ]


def _join_lines(rng: _EdgeCaseRandom, lines: list[str]) -> str:
    line_ending = rng.choice(["\n", "\r\n"])
    return (
        rng.choice(["", "\ufeff"])
        + line_ending.join(lines)
        + rng.choice(["", line_ending, "\r"])
    )


def _random_trade_file(rng: _EdgeCaseRandom) -> str:
    headers = [
        rng.mostly(name, [name.upper(), f" {name}", '"x'], 0.01)
        for name in HEADER_NAMES
    ]
    headers += rng.sample(["Note", "Volume", ""], rng.randrange(3))
    rng.shuffle(headers)

    def random_field(name: str) -> str:
        choices = {
            "Date": ("09-03-2026", ["2026-03-10", "2026-03-08", "31-04-2026", ""]),
            "time": ("02:30:00", ["23:59:59", "00:00:00", "2:30:00"]),
            "Name": (
                "A",
                ['"B, ""C"""', 'D"E', '""', "", '"F"G', '"H', " I ", "J\rK", '""""'],
            ),
            "Side": ("1", ["-1", "+1", "", "007", "1.0", "2147483648", "-2147483648"]),
        }
        valid_number = rng.choice(["100.5", "1e2", ".5", "-3.", "+2.5E-1"])
        edge_case_rate = 0.3 if name in choices else 0.02
        text = rng.mostly(
            *choices.get(name, (valid_number, BAD_NUMBERS)), edge_case_rate
        )
        return f'"{text}"' if '"' not in text and rng.random() < 0.05 else text

    lines = [",".join(rng.mostly(name, [f'"{name}"']) for name in headers)]
    for _ in range(rng.randrange(15)):
        line = ",".join(map(random_field, headers))
        lines.append(
            rng.mostly(
                line, ["", " ", lines[0], lines[-1], line + ",", line[:20]], 0.15
            )
        )
    return _join_lines(rng, lines)


def _random_rate_file(rng: _EdgeCaseRandom) -> str:
    quotes = _random_curve_quotes(rng, rng.randrange(20))
    edge_case_counts = ["0", "+3", "99999999999", "2147483647", f"00{len(quotes)}"]
    count = rng.mostly(str(len(quotes)), edge_case_counts)
    swap = [
        rng.mostly("4.25", BAD_NUMBERS),
        rng.choice(["6M", "400d", "3Y"]),
        "6m",
        "3",
    ]
    rows = [
        [count],
        *([str(value) for value in quote[2:]] for quote in quotes),
        [rng.mostly(rng.choice(["200", "360", "3.705e2"]), [*BAD_NUMBERS, "-1"])],
        rng.mostly(swap, [swap[:3], []]),
    ]
    lines = []
    for row in rows:
        lines += [rng.mostly(",", [" ,\t"]).join(row) + rng.mostly("", [",,", ",note"])]
        lines += rng.mostly([], [[""], [" , ,\t"]])
    return _join_lines(rng, lines + rng.mostly([], [["checked by hand"]]))
