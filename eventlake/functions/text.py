"""String normalization: white space, country codes and test flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventlake.schemas import TEST_FLAG_TOKENS

# Leading or trailing Unicode white space (no-break spaces included).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_unicode(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` only removes spaces)."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def normalize_country(col: Column) -> Column:
    """Strip, upper-case and keep exactly two letters A-Z; anything else becomes ``XX``.

    NULL input also becomes ``XX``. There is no ISO lookup, so ``ZZ`` passes.
    """
    code = F.upper(strip_unicode(col))
    return F.when(code.rlike(r"\A[A-Z]{2}\z"), code).otherwise(F.lit("XX"))


def is_test_token(flag: Column) -> Column:
    """True where an already-trimmed, lower-cased flag is one of the test tokens."""
    return flag.isin(*TEST_FLAG_TOKENS)


def is_test_strict(is_test: Column) -> Column:
    """Test rule of the SQL-style loads: space-trimmed token, or a NULL flag.

    A NULL flag counts as test traffic because ``NOT IN`` over NULL never keeps a row.
    """
    return is_test.isNull() | is_test_token(F.lower(F.trim(is_test)))


def is_test_flagged(is_test: Column) -> Column:
    """Rows that carry an explicit test token (NULL flags are not flagged)."""
    return F.coalesce(is_test_token(F.lower(F.trim(is_test))), F.lit(False))


def is_test_lenient(is_test: Column) -> Column:
    """Test rule of the file cleaning: Unicode-stripped token; NULL is not a test."""
    return F.coalesce(is_test_token(F.lower(strip_unicode(is_test))), F.lit(False))


def is_blank(col: Column) -> Column:
    """NULL, or empty after stripping Unicode white space."""
    return col.isNull() | (strip_unicode(col) == F.lit(""))
