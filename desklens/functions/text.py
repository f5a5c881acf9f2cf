"""Parsers for dates, times, tenors and numbers in string columns.

Each parser returns null for invalid input. Spark's casts alone are too lenient: they trim
whitespace, accept partial dates, and parse ``NaN`` or ``1d`` as numbers.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from desklens.functions.numbers import finite_or_null

# Days per tenor unit, assuming a 360-day year and no calendar adjustments.
TENOR_UNIT_DAYS = {"D": 1, "W": 7, "M": 30, "Y": 360}
DAYS_PER_YEAR = 360

WHITE_SPACE = " \t\r\n"

# Groups 1-3 capture a day-first date and group 4 an ISO date. Other input matches with no captures.
_DATE_PATTERN = (
    r"(?s)\A(?:(\d\d)(-\d\d-)((?!0000)\d{4})|((?!0000)\d{4}-\d\d-\d\d)|.*)\z"
)
_TIME_PATTERN = r"\A(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"
_LENIENT_DAY_FIRST_PATTERN = r"\A[ \t]*+(\d\d?)([-/.])(\d\d?)\2((?!0000)\d{4})[ \t]*+\z"
_LENIENT_YEAR_FIRST_PATTERN = (
    r"\A[ \t]*+((?!0000)\d{4})([-/.])(\d\d?)\2(\d\d?)[ \t]*+\z"
)
_LENIENT_TIME_PATTERN = (
    r"\A[ \t]*+([01]?\d|2[0-3])(?::|h(?!.*:))([0-5]?\d)"
    r"(?::([0-5]?\d)(?:(\.\d{1,6})\d*+)?)?[ \t]*+\z"
)
_INTEGER_PATTERN = r"\A[+-]?\d++\z"
_DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_UNIT_COUNT_PATTERN = r"\A[ \t\r\n]*+(?=0*+[1-9])(\d{1,5})%s[ \t\r\n]*+\z"
_CSV_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",][^,]*+|'


def read_date(text: Column) -> Column:
    """Parse a valid calendar date in strict ``dd-MM-yyyy`` or ``yyyy-MM-dd`` format."""
    return F.regexp_replace(text, _DATE_PATTERN, "$3$2$1$4").try_cast("date")


def read_seconds(text: Column) -> Column:
    """Parse a time in strict ``HH:mm:ss`` format into seconds since midnight."""
    hour, minute, second = (
        text.substr(start, 2).try_cast("int") for start in (1, 4, 7)
    )
    return F.when(text.rlike(_TIME_PATTERN), hour * 3600 + minute * 60 + second)


def parse_date_lenient(text: Column) -> Column:
    """Parse a day-first or year-first date separated by ``-``, ``/`` or ``.``, e.g. ``7/1/2026``.

    Day and month are swapped only if the date would otherwise be invalid.
    """
    candidates = (
        F.when(
            text.rlike(pattern), F.regexp_replace(text, pattern, replacement)
        ).try_cast("date")
        for pattern, replacement in (
            (_LENIENT_DAY_FIRST_PATTERN, "$4-$3-$1"),
            (_LENIENT_DAY_FIRST_PATTERN, "$4-$1-$3"),
            (_LENIENT_YEAR_FIRST_PATTERN, "$1-$3-$4"),
            (_LENIENT_YEAR_FIRST_PATTERN, "$1-$4-$3"),
        )
    )
    return F.coalesce(*candidates)


def parse_seconds_lenient(text: Column) -> Column:
    """Parse ``9:05``, ``9:05:01.25`` or ``9h05`` as seconds since midnight, to the microsecond."""
    hour, minute, second, fraction = (
        F.regexp_extract(text, _LENIENT_TIME_PATTERN, n) for n in range(1, 5)
    )
    seconds = F.concat(F.lit("0"), second, fraction).cast("decimal(8, 6)")
    return hour.try_cast("int") * 3600 + minute.try_cast("int") * 60 + seconds


def build_timestamp_ntz(date: Column, seconds: Column) -> Column:
    """Build a ``timestamp_ntz`` from a date and seconds since midnight, in any session time zone."""
    return date.cast("timestamp_ntz") + seconds * F.expr("INTERVAL 1 SECOND")


def week_start(date: Column) -> Column:
    """Return the Monday of the week containing ``date``."""
    return F.date_sub(date, F.weekday(date))


def read_integer(text: Column) -> Column:
    """Parse digits with an optional sign as a 32-bit integer."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def read_number(text: Column) -> Column:
    """Parse a finite number with an optional sign, decimal point and exponent."""
    return F.when(
        text.rlike(rf"\A{_DECIMAL_PATTERN}\z"), finite_or_null(text.try_cast("double"))
    )


def all_fields_numeric(*fields: Column | str) -> Column:
    """Return whether every field of a line is null, empty, or in :func:`read_number` format."""
    return F.concat_ws("\n", *fields).rlike(
        rf"\A(?:{_DECIMAL_PATTERN})?+(?:\n(?:{_DECIMAL_PATTERN})?+)*+\z"
    )


def strip(text: Column) -> Column:
    """Trim leading and trailing spaces, tabs and line breaks."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def strip_bom(text: Column) -> Column:
    return F.when(text.startswith("\ufeff"), F.substr(text, F.lit(2))).otherwise(text)


def tenor_days(text: Column) -> Column:
    """Convert a tenor such as ``2w`` or ``25Y`` to days."""
    unit_days = F.coalesce(
        *(
            F.when(text.contains(unit) | text.contains(unit.lower()), days)
            for unit, days in TENOR_UNIT_DAYS.items()
        )
    )
    return _parse_positive_count(text, "[DWMYdwmy]") * unit_days


def frequency_days(text: Column) -> Column:
    """Convert a frequency in months, such as ``6m`` or ``3``, to days between payments."""
    return _parse_positive_count(text, "[Mm]?") * TENOR_UNIT_DAYS["M"]


def _parse_positive_count(text: Column, unit_pattern: str) -> Column:
    """Parse a positive 1-5 digit integer followed by a unit, ignoring surrounding whitespace."""
    return F.regexp_extract(text, _UNIT_COUNT_PATTERN % unit_pattern, 1).try_cast("int")


def csv_values(line: Column) -> Column:
    """Split a CSV line into unquoted values, or return null if its quoting is malformed."""
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"\G({_CSV_FIELD_PATTERN}),"), 1
    )
    has_valid_quoting = line.rlike(
        rf"\A(?:{_CSV_FIELD_PATTERN})(?:,(?:{_CSV_FIELD_PATTERN}))*+\z"
    )
    simple_split = F.when(~line.contains('"'), F.split(line, ","))
    return simple_split.when(has_valid_quoting, F.transform(fields, _unquote))


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)
