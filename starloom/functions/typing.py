"""Typing of the exported text values.

The exports are dirty: numbers with surrounding spaces, ``34.0`` for an age,
``unknown`` and ``n/a``, three decimals, values out of ``decimal(10,2)`` range,
ISO or two-digit-year dates and impossible dates such as ``2/30/2020``. Each
rule here accepts exactly one written form and gives NULL for anything else,
never an error, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, or a
# bare fraction. No exponent, no thousands separator, no inner space.
PLAIN_NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"

# Month/day/four-digit year, leading zeros optional.
DATE_TEXT = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
DATE_PATTERN = "M/d/yyyy"

# The first parenthesised run of digits in a file name, e.g. "export (17).csv".
FILE_NUMBER = r"\(([0-9]+)\)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_integer(c: Column | str, kind: str = "int") -> Column:
    """Trimmed plain decimal number truncated toward zero, as ``kind``; else NULL.

    ``' 12 '`` and ``'12.7'`` give 12, ``'-3.9'`` gives -3, ``'34.0'`` gives 34,
    ``'unknown'`` and values outside the range of ``kind`` give NULL. The integer part
    is cut from the text, so no rounding happens on the way.
    """
    t = F.trim(_col(c))
    whole = F.regexp_extract(t, r"^[+-]?[0-9]*", 0)
    # ".5" and "-.5" have no integer digits: their integer part is zero.
    whole = F.regexp_replace(whole, r"^([+-]?)$", "$10")
    return F.when(t.rlike(PLAIN_NUMBER), whole.try_cast(kind))


def as_decimal(c: Column | str, precision: int, scale: int) -> Column:
    """Trimmed plain decimal number rounded half up to ``scale`` places.

    NULL when the text is not a plain number or the rounded value does not fit
    ``decimal(precision, scale)``: ``'1.005'`` gives 1.01 and ``'123456789.00'``
    gives NULL for ``decimal(10,2)``.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(PLAIN_NUMBER), t.try_cast(f"decimal({precision},{scale})"))


def parse_date(c: Column | str) -> Column:
    """A real calendar date written month/day/four-digit year; else NULL.

    ``'2/3/2021'`` and ``'02/03/2021'`` give 2021-02-03; ``'2/30/2021'``,
    ``'2/3/21'`` and ``'2021-02-03'`` give NULL.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(DATE_TEXT), F.try_to_date(t, DATE_PATTERN))


def file_number(name: Column | str) -> Column:
    """The first parenthesised integer in a file name, 0 when there is none.

    NULL when the number does not fit an int.
    """
    n = _col(name)
    return (
        F.when(n.rlike(FILE_NUMBER), F.regexp_extract(n, FILE_NUMBER, 1).try_cast("int"))
        .otherwise(F.lit(0))
        .cast("int")
    )


def loaded_file_number(name: Column | str) -> Column:
    """``file_number`` for rows that are loaded: a number that does not fit is an error.

    Without its number a file's rows would have no keys and vanish from the star.
    """
    n = _col(name)
    message = F.concat(F.lit("The number in this file name does not fit file_id: "), n)
    return F.coalesce(file_number(n), F.when(n.isNotNull(), F.raise_error(message).cast("int")))


def is_export_file(name: Column | str) -> Column:
    """True for names ending in ``.csv`` in any letter case (not ``.csv.bak``)."""
    return F.lower(_col(name)).endswith(".csv")
