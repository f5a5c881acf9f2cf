from datetime import date

import pytest
from pyspark.sql import functions as F

from desklens.functions import text
from desklens.functions.numbers import format_significant_digits
from tests.support import make_dataframe

# Parser -> (valid inputs with their expected values, synthetic inputs that are slightly malformed).
PARSER_CASES = {
    text.read_date: (
        {
            "05-01-2026": date(2026, 1, 5),
            "2026-01-05": date(2026, 1, 5),
            "29-02-2024": date(2024, 2, 29),
        },
        [
            *("29-02-2026", "01-19-2026", "0000-01-01"),
            *("5-1-2026", "2026-01", "2026-01-05 ", "05-01-2026\n"),
        ],
    ),
    text.read_seconds: (
        {"00:00:00": 0, "09:30:07": 34207, "23:59:59": 86399},
        ["24:00:00", "09:61:07", "9:30:07", "09:30", "09:30:07\n", "０9:30:07"],
    ),
    text.tenor_days: (
        {
            "1D": 1,
            "2w": 14,
            "6M": 180,
            "25Y": 9000,
            " \t03m\r\n": 90,
            "99999y": 35999640,
        },
        [
            "M",
            "5X",
            "1.5Y",
            "0D",
            "00000D",
            "6 M",
            "-1Y",
            "100000D",
            "６M",
            "6",
            "6M\xa0",
        ],
    ),
    text.frequency_days: (
        {"6m": 180, "3": 90, " 12M ": 360},
        ["0m", "1Y", "m", "-3m", "6mm"],
    ),
    text.read_integer: (
        {"+1": 1, "-007": -7, "2147483647": 2**31 - 1},
        ["1.0", " 1", "2147483648"],
    ),
    text.read_number: (
        {"1": 1.0, "-.5": -0.5, "3.": 3.0, "+2.5E-1": 0.25},
        ["NaN", "Infinity", "1e999", "1d", "0x10", ".", "1e", " 1", "1,0"],
    ),
}


def _apply_column_function(
    spark, column_fn, inputs: list, data_type: str = "string"
) -> list:
    df = make_dataframe(spark, f"place int, value {data_type}", list(enumerate(inputs)))
    return [
        row[1]
        for row in sorted(df.select("place", column_fn(F.col("value"))).collect())
    ]


@pytest.mark.parametrize("reader", PARSER_CASES, ids=lambda parser: parser.__name__)
def test_parser_accepts_only_valid_input(spark, reader):
    valid_cases, invalid_inputs = PARSER_CASES[reader]
    expected = {**valid_cases, **dict.fromkeys([*invalid_inputs, "", None])}
    assert (
        dict(zip(expected, _apply_column_function(spark, reader, list(expected))))
        == expected
    )


def test_csv_values_follow_quoting_rules(spark):
    expected = {
        "a,,b,": ["a", "", "b", ""],
        '"a,b","",c"d': ["a,b", "", 'c"d'],
        '"say ""hi""",""""': ['say "hi"', '"'],
        ' "a",b': [' "a"', "b"],
        '"a"b,c': None,
        'a,"open': None,
        '"' + 'x""' * 20000 + '"': ['x"' * 20000],
        '"a",' * 20000: ["a"] * 20000 + [""],
    }
    assert _apply_column_function(spark, text.csv_values, list(expected)) == list(
        expected.values()
    )


def test_significant_digits_match_printf(spark):
    values = [
        0.0,
        1.0,
        100.0,
        -18.05769434951234,
        0.0004131611645,
        1.5e-7,
        1e11,
        1e15,
        3.14e20,
    ]
    formatted = _apply_column_function(
        spark, lambda x: format_significant_digits(x, 12), [*values, -0.0], "double"
    )
    assert formatted == [f"{value:.12g}" for value in values] + ["0"]
