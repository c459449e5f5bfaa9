"""Deterministic keys: payload tie-break text and surrogate hashes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.functions.time import utc_text

UNIT_SEPARATOR = "\x1f"


def payload_key(df: DataFrame, columns: Sequence[str]) -> Column:
    """Join ``columns`` as text with U+001F, NULL as empty.

    Timestamps are rendered as fixed-width UTC text so that text order follows
    time order. ``concat_ws`` would skip NULLs, so each part is coalesced first.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    parts = []
    for name in columns:
        c = F.col(name)
        if isinstance(types.get(name), (T.TimestampType, T.TimestampNTZType)):
            text = utc_text(c)
        else:
            text = c.cast("string")
        parts.append(F.coalesce(text, F.lit("")))
    return F.concat_ws(UNIT_SEPARATOR, *parts)


def sha256_hex(*cols: Column) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 text of ``cols`` joined by U+001F."""
    if len(cols) == 1:
        return F.sha2(cols[0], 256)
    return F.sha2(F.concat_ws(UNIT_SEPARATOR, *cols), 256)
