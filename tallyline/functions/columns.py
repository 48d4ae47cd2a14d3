"""Column expressions shared by the reports.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and push down to the Parquet scan where they are filters.
Days are UTC days; the jobs pin the session time zone to UTC.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.schemas import MONEY, TOTAL

# 1899-12-30 00:00 UTC in milliseconds since the epoch: day zero of spreadsheet serial dates
SERIAL_EPOCH_MILLIS = -2209161600000
MILLIS_PER_DAY = 86400000


def col(c: Column | str) -> Column:
    """A column from a name or a column."""
    return F.col(c) if isinstance(c, str) else c


def instant(d: date) -> datetime:
    """Midnight UTC at the start of ``d``."""
    return datetime(d.year, d.month, d.day, tzinfo=timezone.utc)


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp."""
    return F.to_date(col(ts))


def in_days(ts: Column | str, start: date, end: date) -> Column:
    """``ts`` falls on a UTC day from ``start`` to ``end``, both included.

    Written as a half-open timestamp range so the Parquet reader can skip
    row groups by their statistics.
    """
    c = col(ts)
    return (c >= F.lit(instant(start))) & (c < F.lit(instant(end + timedelta(days=1))))


def on_day(ts: Column | str, day: date) -> Column:
    """``ts`` falls on UTC day ``day``."""
    return in_days(ts, day, day)


def zero_filled(c: Column | str) -> Column:
    """A missing amount counts as zero."""
    return F.coalesce(col(c), F.lit(0))


def total(c: Column | str) -> Column:
    """An amount as the report's total type, decimal(28,2)."""
    return col(c).cast(TOTAL)


def money(c: Column | str) -> Column:
    """An amount as decimal(18,2), the stored amount type."""
    return col(c).cast(MONEY)


def variance(a: Column | str, b: Column | str) -> Column:
    """Signed difference of two zero-filled amounts, with no tolerance."""
    return total(zero_filled(a) - zero_filled(b))


def net_total(a: Column | str, b: Column | str) -> Column:
    """Sum of two zero-filled amounts."""
    return total(zero_filled(a) + zero_filled(b))


def has_marker(c: Column | str, marker: str) -> Column:
    """Case-sensitive substring test, the ``LIKE '%marker%'`` of the daily job."""
    return col(c).contains(marker)


# White space around a cell: ASCII and Latin-1 blanks, and the wide blanks of spreadsheets.
WHITE_SPACE = " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0\u2007\u202f\u3000\ufeff"


def trimmed(c: Column | str) -> Column:
    """A text without white space around it.

    Most cells have none, which their first and last character tell at little cost."""
    t = col(c)
    plain = (t >= F.lit("!")) & (t < F.lit("\x7f")) & F.substring(t, -1, 1).between("!", "~")
    return F.when(plain, t).otherwise(F.btrim(t, F.lit(WHITE_SPACE)))


def computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Adds columns that are evaluated once per row, or replaces those of the same name.

    Spark moves a filter on a computed column below the computation and repeats it there, once
    per condition. Filters on columns that come out of a generator stay above it, so costly
    parsing is not repeated. The generator gives exactly one row for each row.
    """
    kept = [c for c in df.columns if c not in columns]
    return df.select(*kept, F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def blank_to_null(c: Column | str) -> Column:
    """Trims a text cell; an empty cell becomes NULL."""
    t = trimmed(c)
    return F.when(t != F.lit(""), t)


def parse_amount(c: Column | str) -> Column:
    """Reads an amount cell such as ``1500``, ``1500.00`` or ``1,500.00``.

    Anything that is not a plain decimal number after removing commas, the
    empty cell included, gives NULL.
    """
    return trimmed_amount(trimmed(c))


def trimmed_amount(c: Column | str) -> Column:
    """``parse_amount`` for a text without white space around it."""
    t = F.replace(col(c), F.lit(","), F.lit(""))
    return F.when(t.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?$"), t.try_cast(MONEY))


_SERIAL = r"^[0-9]+(\.[0-9]+)?$"
_ISO_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{3})?\z"


def serial_day_to_timestamp(t: Column) -> Column:
    """A spreadsheet serial day number (days since 1899-12-30 UTC) as a timestamp,
    rounded to the millisecond with exact decimal arithmetic."""
    millis = F.round(t.try_cast("decimal(30,12)") * F.lit(MILLIS_PER_DAY), 0)
    return F.timestamp_millis((F.lit(SERIAL_EPOCH_MILLIS) + millis.try_cast("bigint")))


def parse_deposit_time(c: Column | str) -> Column:
    """Reads a deposit time cell in one of the bank's three layouts.

    ``yyyy-MM-dd HH:mm:ss`` with optional ``.SSS``, ``dd-MM-yyyy HH:mm:ss``, or
    a serial day number. Anything else, the empty cell included, gives NULL.

    The layout is chosen by length and separator position, which costs almost
    nothing; the strict parse of that one layout then rejects any other text. The bank's
    usual layout is Spark's own, which a plain cast reads several times faster than a pattern.
    """
    return trimmed_deposit_time(trimmed(c))


def trimmed_deposit_time(c: Column | str) -> Column:
    """``parse_deposit_time`` for a text without white space around it."""
    t = col(c)
    n = F.length(t)
    iso = F.substring(t, 5, 1) == "-"
    dmy = F.substring(t, 3, 1) == "-"
    return (F.when(iso, F.when(t.rlike(_ISO_TIME), t.try_cast("timestamp")))
            .when((n == 19) & dmy, F.try_to_timestamp(t, F.lit("dd-MM-yyyy HH:mm:ss")))
            .when(~iso & ~dmy & t.rlike(_SERIAL), serial_day_to_timestamp(t)))


def parse_posted_date(c: Column | str) -> Column:
    """Reads a ``yyyy-MM-dd`` cell as midnight UTC; empty or unreadable gives NULL."""
    t = trimmed(c)
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), t.try_cast("timestamp"))


def _before_last_underscore(path: Column | str) -> tuple[Column, Column]:
    """Whether a path's file name has an underscore, and the text between its last two. Plain string
    functions, no backtracking regular expression, since this runs on every bank row."""
    name = F.substring_index(col(path), "/", -1)
    return F.instr(name, "_") > 0, F.substring_index(F.substring_index(name, "_", -2), "_", 1)


def file_date_digits(path: Column | str) -> Column:
    """The ``yyyymmdd`` text just before the last underscore of a file name, or NULL."""
    named, digits = _before_last_underscore(path)
    return F.when(named & digits.rlike("^[0-9]{8}$"), digits)


def file_business_date(path: Column | str) -> Column:
    """The business date a bank file is named for: the ``yyyymmdd`` just before
    the last underscore of the file name."""
    return F.try_to_date(file_date_digits(path), "yyyyMMdd")


def file_named_for(path: Column | str, start: date, end: date) -> Column:
    """The file is named for a business day from ``start`` to ``end``.

    Looks the date text up among those of the period's days, so a row's path is taken apart
    once and no date is parsed."""
    named, digits = _before_last_underscore(path)
    days = [start + timedelta(days=i) for i in range((end - start).days + 1)]
    return named & digits.isin(*[f"{d:%Y%m%d}" for d in days])


def file_folder_date(path: Column | str) -> Column:
    """The ``yyyy/MM/dd`` folder date of a bank file path."""
    parts = F.regexp_extract(col(path), r"(?:^|/)([0-9]{4}/[0-9]{2}/[0-9]{2})/", 1)
    return F.try_to_date(F.when(parts != "", parts), "yyyy/MM/dd")


def drop_folder(day: date) -> str:
    """The dated folder a business day's bank file lands in: the next day's date."""
    landed = day + timedelta(days=1)
    return landed.strftime("%Y/%m/%d")


def drop_directory(day: Column | str, area: str = "mis", folder: str = "CASH DEPOSIT MIS") -> Column:
    """The folder each business day's bank files should lie in: that of the next day."""
    return F.concat(F.lit(f"{area}/"), F.date_format(F.date_add(col(day), 1), "yyyy/MM/dd"), F.lit(f"/{folder}"))


def drop_pattern(day: Column | str, prefix: str = "DEPOSIT_MIS_", extension: str = "xlsx") -> Column:
    """The pattern of each business day's bank files, for a whole column of dates."""
    return F.concat(drop_directory(day), F.lit(f"/{prefix}"), F.date_format(col(day), "yyyyMMdd"),
                    F.lit(f"*.{extension}"))


def month_start(d: Column | str) -> Column:
    """The first day of a date's month."""
    return F.trunc(col(d), "month")
