"""Parsers from staged text to typed values, as Spark column expressions.

Every parser returns NULL instead of failing, so one bad cell never aborts a
job; callers decide whether NULL means "reject" (warehouse load) or "missing"
(QA track).  Shapes are checked with a regular expression first and values
are then built with Spark's own date and decimal functions, so no parser
depends on the session time zone or on locale-specific leniency.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from channelwise.functions.text import col_of, trim_spaces

# Patterns end in \z: unlike $, it admits no line break after the value.
# Day-first date and time with 1-2 digit day, month, hour and minute and a
# four digit year, e.g. 1/5/2026 9:05 or 01/05/2026 09:05.
DMY_HM = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2})\z"
# Day-first date, e.g. 1/5/2026 or 01/05/2026.
DMY = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"
# ISO date, e.g. 2026-05-01.
ISO_DATE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})\z"
# Plain decimal: optional sign, digits, optional point and digits.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]*)?\z"
# What is left of a lenient money string must look like a number.
LENIENT_NUMBER = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)\z"

DATE_FORMATS = ("dmy", "iso")


def _group(c: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(c, pattern, idx).cast("int")


def parse_dmy_hm(c: Column | str) -> Column:
    """``d/M/yyyy H:m`` text (not trimmed) to ``timestamp_ntz``; NULL if invalid.

    The shape is matched once; the parts are then cut at their separators.
    """
    x = col_of(c)
    parts = [
        F.substring(F.substring_index(x, "/", -1), 1, 4),
        F.substring_index(F.substring_index(x, "/", 2), "/", -1),
        F.substring_index(x, "/", 1),
        F.substring_index(F.substring_index(x, " ", -1), ":", 1),
        F.substring_index(x, ":", -1),
    ]
    ts = F.try_make_timestamp_ntz(*[part.cast("int") for part in parts], F.lit(0))
    return F.when(x.rlike(DMY_HM), ts)


def _make_date(y: Column, m: Column, d: Column) -> Column:
    return F.to_date(F.try_make_timestamp_ntz(y, m, d, F.lit(0), F.lit(0), F.lit(0)))


def parse_date(c: Column | str, formats: tuple[str, ...] = DATE_FORMATS) -> Column:
    """Space-trimmed date text to ``date``, trying each format in turn.

    ``dmy`` is ``d/M/yyyy`` and ``iso`` is ``yyyy-MM-dd``; impossible dates
    such as 31/02 give NULL.
    """
    x = trim_spaces(c)
    tries = []
    for fmt in formats:
        if fmt == "dmy":
            tries.append(
                F.when(
                    x.rlike(DMY),
                    _make_date(_group(x, DMY, 3), _group(x, DMY, 2), _group(x, DMY, 1)),
                )
            )
        elif fmt == "iso":
            tries.append(
                F.when(
                    x.rlike(ISO_DATE),
                    _make_date(
                        _group(x, ISO_DATE, 1), _group(x, ISO_DATE, 2), _group(x, ISO_DATE, 3)
                    ),
                )
            )
        else:
            raise ValueError(f"unknown date format {fmt!r}")
    return F.coalesce(*tries) if len(tries) > 1 else tries[0]


def parse_decimal(c: Column | str, precision: int = 10, scale: int = 2) -> Column:
    """Space-trimmed plain decimal text to ``decimal(precision, scale)``.

    Rounds half up to ``scale`` places; NULL when the text is not a plain
    decimal or the value does not fit (10^8 and above for decimal(10,2)).
    """
    x = trim_spaces(c)
    return F.when(x.rlike(PLAIN_DECIMAL), x.try_cast(f"decimal({precision},{scale})"))


def is_blank(c: Column | str) -> Column:
    """NULL or only spaces."""
    return F.coalesce(trim_spaces(c) == F.lit(""), F.lit(True))


def parse_money_lenient(c: Column | str) -> Column:
    """Delete every character but digits, '.' and '-', then read a double.

    This is the QA track's forgiving reading: ``$1,234.50`` gives 1234.5 and
    ``(5.00)`` gives 5.0.  NULL when nothing number-like is left.
    """
    kept = F.regexp_replace(col_of(c), r"[^0-9.\-]", "")
    return F.when(kept.rlike(LENIENT_NUMBER), kept.try_cast("double"))


def yes_flag(c: Column | str) -> Column:
    """1 when the space-trimmed, upper-cased text is YES, else 0 (NULL too)."""
    return F.when(F.upper(trim_spaces(c)) == F.lit("YES"), F.lit(1)).otherwise(F.lit(0)).cast(
        "tinyint"
    )


def ntz_literal(value) -> Column:
    """A ``timestamp_ntz`` literal that no session or process time zone can shift."""
    return F.lit(value.isoformat(" ")).cast("timestamp_ntz")
