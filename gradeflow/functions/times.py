"""Time helpers for the tables' wall-clock (UTC) timestamps.

The landing tables store times as ``TIMESTAMP_NTZ`` holding UTC wall-clock
values.  Watermarks need instants (``TIMESTAMP``); the conversions here are
exact and do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
_HOUR_MICROS = 3_600_000_000


def micros_since_epoch(wall_clock: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), wall_clock)


def instant(df: DataFrame, name: str) -> Column:
    """Column ``name`` as a ``TIMESTAMP`` instant (UTC wall-clock if NTZ)."""
    if isinstance(df.schema[name].dataType, TimestampNTZType):
        return F.timestamp_micros(micros_since_epoch(F.col(name)))
    return F.col(name)


def hour_start(wall_clock: Column) -> Column:
    """Start of the UTC hour holding a wall-clock time, as ``TIMESTAMP_NTZ``."""
    micros = micros_since_epoch(wall_clock)
    return F.timestamp_add(
        "MICROSECOND", micros - F.pmod(micros, F.lit(_HOUR_MICROS)), F.expr(_EPOCH)
    )


def as_instants(df: DataFrame, *names: str) -> DataFrame:
    """``df`` with the named wall-clock columns presented as ``TIMESTAMP``
    instants (the same UTC moment), keeping column order."""
    return df.select(*[instant(df, c).alias(c) if c in names else F.col(c) for c in df.columns])
