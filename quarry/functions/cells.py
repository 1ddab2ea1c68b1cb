"""Row keys of wide-column cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_key(writer: Column, written_at: Column) -> Column:
    """``<writer>:<epoch milliseconds>``, e.g. ``pool-1-thread-3:1773466680352``.

    Puts of one writer within one millisecond share the key.
    """
    return F.concat(writer, F.lit(":"), F.unix_millis(written_at).cast("string"))
