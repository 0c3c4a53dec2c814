"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space, as Java regular expressions see it with (?U).
_SPACE_RUN = r"(?U)\s+"
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def full_name(first: Column | str, last: Column | str) -> Column:
    """First and last name joined by one space, NULL parts skipped.

    Two NULLs give the empty string.
    """
    return F.concat_ws(" ", first, last)


def email_key(c: Column | str) -> Column:
    """An email without outer white space and in lower case; NULL if nothing is left."""
    col = F.col(c) if isinstance(c, str) else c
    return F.nullif(F.lower(F.regexp_replace(col, _EDGE_SPACE, "")), F.lit(""))


def normal_form(c: Column | str) -> Column:
    """Trim, collapse each run of white space to one space, lower-case.

    NULL stays NULL. Used to spot the same entity written with different case
    or spacing.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(F.regexp_replace(col, _EDGE_SPACE, ""), _SPACE_RUN, " "))
