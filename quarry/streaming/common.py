"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from quarry.functions import events as ev
from quarry.operators.events import emit_where


def with_trigger(writer: DataStreamWriter, trigger: Mapping | None) -> DataStreamWriter:
    """Apply a trigger given as keyword arguments, e.g. ``{"processingTime": "20 seconds"}``."""
    return writer.trigger(**dict(trigger)) if trigger else writer


def decode_messages(messages: DataFrame) -> DataFrame:
    """Messages with the 12 envelope fields and a ``malformed`` flag (null values are malformed)."""
    decoded = ev.decode_envelope(F.col("value"))
    return messages.select("*", decoded.alias("_env")).select(
        *messages.columns,
        *ev.envelope_columns(F.col("_env")),
        ev.is_malformed(F.col("_env"), F.col("value")).alias("malformed"),
    )


def message_events(messages: DataFrame, fields: Sequence[str] = ev.ENVELOPE_FIELDS) -> DataFrame:
    """Well-formed events of a message stream, with the message columns kept (one parse per value).

    Only the wanted envelope ``fields`` are decoded; which values are
    malformed does not depend on them.
    """
    decoded = messages.select(*messages.columns, ev.decode_envelope(F.col("value"), fields).alias("_env"))
    env = F.col("_env")
    return emit_where(
        decoded,
        ~ev.is_malformed(env, F.col("value")),
        [*[F.col(c) for c in messages.columns], *ev.envelope_columns(env, fields)],
    )


def finish(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query to stop and raise its failure, if any."""
    query.awaitTermination()
    failure = query.exception()
    if failure is not None:
        raise failure
    return query
