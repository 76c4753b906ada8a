"""Numbers written as text in forum exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def decimal_text(text: Column) -> Column:
    """The trimmed text if it spells a decimal number, else NULL.

    Casts also take forms such as '12d' and '0x1p3', which are no numbers in an export.
    """
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(DECIMAL_NUMBER), trimmed)


def number_text_value(text: Column) -> Column:
    """The finite double a text spells, or NULL ('NA', '', 'abc', 'NaN', '12d' give NULL)."""
    x = decimal_text(text).try_cast("double")
    return F.when(
        x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x
    ).otherwise(F.lit(None).cast("double"))


def number_text_to_long(text: Column, default: int = 0) -> Column:
    """Integer value of a number text, truncated toward zero; `default` when unreadable.

    Whole-number text converts exactly; other numbers ('12.7', '1e3') go through a
    double and are truncated ('12.7' gives 12).
    """
    exact = decimal_text(text).try_cast("long")
    via_double = number_text_value(text).try_cast("long")
    return F.coalesce(exact, via_double, F.lit(default).cast("long"))
