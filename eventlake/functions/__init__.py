"""Column expressions: every function takes and returns ``pyspark.sql.Column``.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none evaluates Python per row.
"""

from eventlake.functions.keys import payload_key, sha256_hex
from eventlake.functions.revenue import (
    lenient_revenue,
    lenient_revenue_is_number,
    strict_revenue,
)
from eventlake.functions.text import (
    is_blank,
    is_test_lenient,
    is_test_strict,
    is_test_token,
    normalize_country,
    strip_unicode,
)
from eventlake.functions.time import parse_iso_timestamp, utc_day, utc_text, week_start

__all__ = [
    "is_blank",
    "is_test_lenient",
    "is_test_strict",
    "is_test_token",
    "lenient_revenue",
    "lenient_revenue_is_number",
    "normalize_country",
    "parse_iso_timestamp",
    "payload_key",
    "sha256_hex",
    "strict_revenue",
    "strip_unicode",
    "utc_day",
    "utc_text",
    "week_start",
]
