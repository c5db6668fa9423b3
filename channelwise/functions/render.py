"""Rendering values into issue messages, as Spark column expressions.

Issue messages print values the way the QA report has always printed them:
missing text as ``None``, numbers as Python prints a float (``84.1``,
``0.0``, ``123456789.0``) and statistics with exactly two decimals.  Spark's
own double-to-string switches to exponents at 10^7 and, on some JVMs, is not
the shortest round-tripping form, so the float form is built here from
Java's correctly rounded ``%e`` output instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelwise.functions.text import col_of

_MAX_DIGITS = 17  # enough significant digits to round-trip any double


def py_str(c: Column | str) -> Column:
    """Text as Python prints it: NULL becomes ``None``."""
    return F.coalesce(col_of(c).cast("string"), F.lit("None"))


def _shortest_sci(x: Column) -> Column:
    """Shortest ``d.ddde±XX`` string that reads back as the same double."""
    tries = []
    for k in range(_MAX_DIGITS):
        s = F.format_string(f"%.{k}e", x)
        tries.append(F.when(s.try_cast("double") == x, s))
    return F.coalesce(*tries)


def with_py_float_repr(
    df: DataFrame, src: str, out: str, only_when: Column | None = None
) -> DataFrame:
    """Add column ``out``: double column ``src`` printed like Python's ``repr``.

    The shortest round-tripping digits are written in fixed notation when the
    decimal exponent lies in [-4, 16), else as ``1.5e+16``; infinities and NaN
    print as ``inf``, ``-inf`` and ``nan``, and NULL stays NULL.  The work is
    split over three projections so each intermediate value is computed once
    per row.  With ``only_when`` the (comparatively costly) digit search runs
    only on rows where that condition holds; other rows get NULL.
    """
    x = F.col(src).cast("double")
    tmp_s, tmp_d, tmp_e = f"__{out}_sci", f"__{out}_digits", f"__{out}_exp"
    sci = _shortest_sci(x) if only_when is None else F.when(only_when, _shortest_sci(x))
    staged = df.withColumn(tmp_s, sci)
    s = F.col(tmp_s)
    stripped = F.regexp_replace(
        F.concat(F.regexp_extract(s, r"^-?([0-9])", 1), F.regexp_extract(s, r"^-?[0-9]\.?([0-9]*)e", 1)),
        "0+$",
        "",
    )
    staged = staged.withColumn(
        tmp_d, F.when(stripped == F.lit(""), F.lit("0")).otherwise(stripped)
    ).withColumn(tmp_e, F.regexp_extract(s, r"e([+-][0-9]+)$", 1).try_cast("int"))
    digits, exp = F.col(tmp_d), F.col(tmp_e)
    n = F.length(digits)
    fixed = (
        F.when(exp >= n - 1, F.concat(F.rpad(digits, exp + 1, "0"), F.lit(".0")))
        .when(
            exp >= 0,
            F.concat(digits.substr(F.lit(1), exp + 1), F.lit("."), digits.substr(exp + 2, n)),
        )
        .otherwise(F.concat(F.lit("0."), F.lpad(digits, n - exp - 1, "0")))
    )
    mantissa = F.when(
        n > 1, F.concat(digits.substr(F.lit(1), F.lit(1)), F.lit("."), digits.substr(F.lit(2), n))
    ).otherwise(digits)
    abs_exp = F.abs(exp).cast("string")
    exp_text = F.concat(
        F.when(exp < 0, F.lit("-")).otherwise(F.lit("+")),
        F.when(F.abs(exp) < 10, F.concat(F.lit("0"), abs_exp)).otherwise(abs_exp),
    )
    body = F.when((exp >= -4) & (exp < 16), fixed).otherwise(
        F.concat(mantissa, F.lit("e"), exp_text)
    )
    sign = F.when(s.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    rendered = (
        F.when(x.isNull() | s.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(x), F.lit("nan"))
        .when(x == F.lit(float("inf")), F.lit("inf"))
        .when(x == F.lit(float("-inf")), F.lit("-inf"))
        .otherwise(F.concat(sign, body))
    )
    return staged.withColumn(out, rendered).drop(tmp_s, tmp_d, tmp_e)


def fixed2(c: Column | str) -> Column:
    """A statistic rounded half up to two places and printed with two decimals."""
    return col_of(c).cast("decimal(38,2)").cast("string")
