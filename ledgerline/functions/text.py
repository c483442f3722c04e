"""Text expressions shared by the staffing reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_name(first: str | Column = "first_name", last: str | Column = "last_name") -> Column:
    """First name, one blank, last name, as stored; NULL when either part is NULL.

    ``concat`` (not ``concat_ws``) keeps the SQL rule that NULL in any operand
    makes the whole string NULL.
    """
    return F.concat(F.col(first) if isinstance(first, str) else first, F.lit(" "),
                    F.col(last) if isinstance(last, str) else last)


def blank_or_null(c: str | Column) -> Column:
    """TRUE when a text value is NULL or consists of blanks only."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNull() | (F.trim(col) == F.lit(""))
