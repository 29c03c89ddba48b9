"""Typed casts and text cleanup as native Spark column expressions.

All helpers return ``Column`` objects, so they stay inside whole-stage code
generation.  Strict casts use ``try_cast`` plus ``raise_error``: a value that
should parse but does not fails the job instead of turning into NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


#: A number as text: Spark's own casts also take endings such as the ``d`` of ``27d``.
NUMBER = r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def number(raw: Column, data_type: str) -> Column:
    """Text as a number of the given type, NULL where it is none."""
    return F.when(raw.rlike(NUMBER), raw.try_cast(data_type))


def _fail(message: str, raw: Column) -> Column:
    return F.raise_error(F.concat(F.lit(message), F.coalesce(raw, F.lit("NULL"))))


def blank_to_null(raw: Column) -> Column:
    """Trim surrounding spaces; empty text becomes NULL."""
    return F.nullif(F.trim(raw), F.lit(""))


def strict_float(raw: Column, name: str = "value") -> Column:
    """Text as a 32-bit float; NULL stays NULL, unparseable text fails."""
    parsed = number(raw, "float")
    return F.coalesce(
        parsed,
        F.when(raw.isNotNull(), _fail(f"{name}: not a number: ", raw)).cast("float"),
    )


def strict_date(raw: Column, name: str = "date") -> Column:
    """ISO ``YYYY-MM-DD`` text as a date; unparseable text fails."""
    parsed = raw.try_cast("date")
    return F.coalesce(
        parsed,
        F.when(raw.isNotNull(), _fail(f"{name}: not a date: ", raw)).cast("date"),
    )


def whole_number(raw: Column, name: str = "value") -> Column:
    """Text as an int, accepting integral decimals such as ``'4.0'``.

    Fractional or non-numeric text fails the job; NULL stays NULL.
    """
    dec = raw.try_cast("decimal(38,9)")
    ok = dec.isNotNull() & (dec == F.floor(dec))
    return (
        F.when(raw.isNull(), F.lit(None).cast("int"))
        .when(ok, dec.cast("int"))
        .otherwise(_fail(f"{name}: not a whole number: ", raw).cast("int"))
    )


def zero_fill(value: Column, data_type: str = "float") -> Column:
    """Replace NULL with 0 of the same type (a bare 0 would widen floats)."""
    return F.coalesce(value, F.lit(0).cast(data_type))


def readable_short_date(raw: Column, pivot_year: int = 69) -> Column:
    """``d-Mon-yy`` text such as ``5-Feb-25`` as a date, NULL where it is none.

    Two-digit years ``pivot_year``..99 mean 19xx, the rest 20xx.
    """
    parts = F.split(raw, "-")
    yy_text = parts.getItem(2)
    yy = yy_text.try_cast("int")
    year = F.when(yy >= pivot_year, yy + 1900).otherwise(yy + 2000)
    normal = F.concat_ws(
        "-", parts.getItem(0), F.initcap(parts.getItem(1)), year.cast("string")
    )
    return F.when(
        (F.size(parts) == 3) & yy_text.rlike("^[0-9]{2}$"),
        F.try_to_date(normal, "d-MMM-yyyy"),
    )


def short_date(raw: Column, pivot_year: int = 69, name: str = "date") -> Column:
    """``d-Mon-yy`` text as a date; text that does not parse fails the job."""
    return F.coalesce(
        readable_short_date(raw, pivot_year),
        F.when(raw.isNotNull(), _fail(f"{name}: not a d-Mon-yy date: ", raw)).cast("date"),
    )


def series_label(name: Column, suffix: str = "_cases") -> Column:
    """A series name without its ``_cases`` suffix, for titles and legends."""
    return F.regexp_replace(name, f"{suffix}$", "")
