"""Parsing of the vendor revenue text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventlake.functions.text import strip_unicode

# A plain number: optional sign, digits with at most one dot, optional exponent.
PLAIN_NUMBER = r"\A[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"


# Exact amounts below 10 ** 34; their sums have two digits more.
REVENUE_TYPE = "decimal(36,2)"


def strict_revenue(revenue_text: Column) -> Column:
    """Revenue of the SQL-style loads as an exact amount (``REVENUE_TYPE``).

    Commas become dots, an empty text is NULL, and the cast rounds half away from
    zero to two places. Text that is not a number also yields NULL instead of
    failing the whole job.
    """
    dotted = F.translate(revenue_text, ",", ".")
    return F.nullif(dotted, F.lit("")).try_cast(REVENUE_TYPE)


def lenient_amount_text(revenue_text: Column) -> Column:
    """The amount as the vendor wrote it, with a decimal point; ``0`` for unreadable text."""
    return F.when(lenient_revenue_is_number(revenue_text), _lenient_text(revenue_text)).otherwise(F.lit("0"))


def _lenient_text(revenue_text: Column) -> Column:
    return F.translate(strip_unicode(revenue_text), ",", ".")


def lenient_revenue_is_number(revenue_text: Column) -> Column:
    """True when the file-cleaning parser can read the text (empty and NULL cannot)."""
    return F.coalesce(_lenient_text(revenue_text).rlike(PLAIN_NUMBER), F.lit(False))


def lenient_revenue(revenue_text: Column) -> Column:
    """Revenue of the file cleaning as a double; unreadable text becomes 0.0."""
    text = _lenient_text(revenue_text)
    return F.when(lenient_revenue_is_number(revenue_text), text.try_cast("double")).otherwise(
        F.lit(0.0)
    )
