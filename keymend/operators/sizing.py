"""Broadcast a join side only after its size has been measured."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keymend.operators.materialize import materialize

#: Sides of up to this many bytes are sent to every executor.
DEFAULT_BROADCAST_BYTES = 8 << 20

#: Session setting that overrides DEFAULT_BROADCAST_BYTES.
BROADCAST_BYTES_CONF = "keymend.broadcast.maxBytes"


def measured_bytes(df: DataFrame) -> int:
    """Bytes of all rows: the lengths of texts, 8 for any other field and 16 for each row."""
    row = F.lit(16 + 8 * len(df.columns))
    for name, kind in df.dtypes:
        if kind in ("string", "binary"):
            row = row + F.coalesce(F.octet_length(F.col(f"`{name}`")), F.lit(0))
    return df.agg(F.sum(row.cast("long"))).first()[0] or 0


def broadcast_if_small(df: DataFrame, max_bytes: int | None = None) -> DataFrame:
    """``F.broadcast(df)`` when the rows of ``df`` fit into ``max_bytes``, else ``df`` unchanged.

    Broadcasting the small side of a join avoids shuffling the large one.  Measuring is an
    action that sends one row per task, so pass a cheap or materialised DataFrame.  Past
    the limit the join shuffles, and AQE splits its hot keys.  The limit is ``max_bytes``,
    else the session setting ``keymend.broadcast.maxBytes``, else
    :data:`DEFAULT_BROADCAST_BYTES`.
    """
    if max_bytes is None:
        max_bytes = int(df.sparkSession.conf.get(BROADCAST_BYTES_CONF, None) or DEFAULT_BROADCAST_BYTES)
    return F.broadcast(df) if measured_bytes(df) <= max_bytes else df


def small_side(df: DataFrame, max_bytes: int | None = None) -> DataFrame:
    """Materialise a derived join side once, then broadcast it if it is small.

    For sides whose size is only known after computing them (names of the users in a
    log, say): they are checkpointed, measured from the stored rows, and joined from there.
    """
    return broadcast_if_small(materialize(df), max_bytes)
