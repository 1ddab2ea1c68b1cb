"""Click events: decoding JSON lines, filtering by app, keying, grouping, payloads.

Lines are decoded once with an explicit envelope schema (no inference pass)
inside the JVM. Malformed lines never reach the event table; they go to a
quarantine with their position so they can be inspected and replayed.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions import events as ev

EVENT_COLUMNS = ev.ENVELOPE_FIELDS


class Decoded(NamedTuple):
    """Events and the quarantine of one decoding pass."""

    events: DataFrame
    quarantine: DataFrame


def decode_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """All input columns, the envelope fields, and a ``malformed`` flag per line."""
    decoded = ev.decode_envelope(F.col(value))
    return lines.select("*", decoded.alias("_env")).select(
        *[F.col(c) for c in lines.columns],
        *ev.envelope_columns(F.col("_env")),
        ev.is_malformed(F.col("_env"), F.col(value)).alias("malformed"),
    )


def emit_where(df: DataFrame, condition, columns: Sequence) -> DataFrame:
    """Rows of ``columns`` where ``condition`` holds, emitted through a generator.

    A plain filter on fields of a decoded struct lets the optimizer copy the
    JSON parse into the filter condition (and push it below a repartition),
    so each line would be parsed two or three times. Emitting the kept rows
    from a generator over the already decoded struct parses each line once.
    """
    return df.select(F.inline(F.when(condition, F.array(F.struct(*columns)))))


def parse_click_events(
    lines: DataFrame,
    value: str = "value",
    keep: Sequence[str] = ("line_id",),
    quarantine_keep: Sequence[str] = ("line_id", "file_name"),
) -> Decoded:
    """Split JSON lines into events (``keep`` + 12 fields) and a quarantine.

    The quarantine holds ``quarantine_keep`` and the raw ``value`` of each
    line that is not one envelope object; events plus quarantine equal the input.
    """
    events = click_events(lines, value, keep)
    cols = list(dict.fromkeys([*quarantine_keep, value]))
    decoded = lines.select(*cols, ev.decode_envelope(F.col(value), fields=()).alias("_env"))
    quarantine = emit_where(decoded, ev.is_malformed(F.col("_env"), F.col(value)), [F.col(c) for c in cols])
    return Decoded(events, quarantine)


def click_events(
    lines: DataFrame,
    value: str = "value",
    keep: Sequence[str] = ("line_id",),
    on_error: str = "drop",
    fields: Sequence[str] = EVENT_COLUMNS,
) -> DataFrame:
    """The events of JSON lines (``keep`` columns and the wanted envelope ``fields``), one parse per line.

    ``on_error="drop"`` leaves malformed lines out (``parse_click_events``
    also returns them as a quarantine); ``"fail"`` fails the job on the first
    malformed line, naming its first ``keep`` column. Asking for fewer
    ``fields`` decodes less and never changes which lines are malformed.
    """
    if on_error not in ("drop", "fail"):
        raise ValueError("on_error must be 'drop' or 'fail'")
    decoded = lines.select(*keep, F.col(value).alias("_raw"), ev.decode_envelope(F.col(value), fields).alias("_env"))
    env = F.col("_env")
    keep_row = ~ev.is_malformed(env, F.col("_raw"))
    if on_error == "fail":
        where = F.lit("malformed click line")
        if keep:
            where = F.concat(F.lit(f"malformed click line, {keep[0]} "), F.col(keep[0]).cast("string"))
        keep_row = F.when(keep_row, F.lit(True)).otherwise(F.raise_error(where))
    return emit_where(decoded, keep_row, [*[F.col(k) for k in keep], *ev.envelope_columns(env, fields)])


def filter_by_app(events: DataFrame, app_key: str) -> DataFrame:
    """Events whose ``ak`` equals ``app_key`` exactly; null never matches."""
    return events.where(F.col("ak") == F.lit(app_key))


def filter_by_apps(events: DataFrame, app_keys: Sequence[str]) -> DataFrame:
    """Events whose ``ak`` equals one of ``app_keys`` exactly."""
    return events.where(F.col("ak").isin(*app_keys))


def union_all(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows of ``a`` then ``b`` by column name, duplicates kept."""
    return a.unionByName(b)


def union_app_events(events: DataFrame, first_key: str, second_key: str) -> DataFrame:
    """Events of the first app key followed by those of the second, duplicates kept.

    Equal to ``union_all(filter_by_app(first), filter_by_app(second))`` but
    reads and decodes the input once: each event is emitted once per key it
    matches (twice if both keys are the same).
    """
    keys = F.array(F.lit(first_key), F.lit(second_key))
    return (
        events.where(F.col("ak").isin(first_key, second_key))
        .withColumn("_match", F.explode(F.filter(keys, lambda k: k == F.col("ak"))))
        .drop("_match")
    )


def key_by(events: DataFrame, field: str) -> DataFrame:
    """``key, event``: each event paired with one of its fields; null keys kept."""
    return events.select(F.col(field).alias("key"), F.struct(*events.columns).alias("event"))


def click_app_counts(events: DataFrame, app_keys: Sequence[str]) -> DataFrame:
    """One row: qualifying events and distinct app keys among them, in one aggregate."""
    return filter_by_apps(events, app_keys).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("ak").alias("n_groups")
    )


def group_records(keyed: DataFrame, columns: Sequence[str], key: str = "key", alias: str = "events") -> DataFrame:
    """``key, n_events, events``: every record of a key gathered into one array.

    Meant for bounded groups (a device's events). Gathering is partial per task
    before the shuffle, but each key's final array is held by one task. The
    array is sorted by ``columns`` so that the result does not depend on the
    order in which tasks finished.
    """
    return keyed.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.array_sort(F.collect_list(F.struct(*columns))).alias(alias),
    )


def group_records_chunked(
    keyed: DataFrame, columns: Sequence[str], key: str = "key", max_per_row: int = 100_000, alias: str = "events"
) -> DataFrame:
    """``key, chunk, n_events, events``: records of a key gathered in rows of bounded size.

    Keys with at most ``max_per_row`` records get one row (chunk 0). A hot key
    is split into ``ceil(n / max_per_row)`` chunks by a hash of the record, so
    no task or row ever holds more than about ``max_per_row`` of its records.
    Spark broadcasts the hot keys if they turn out to be few, else it shuffles.
    Null keys form one key like any other.
    """
    counts = keyed.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    hot = counts.where(F.col("_n") > max_per_row).select(
        F.col(key).alias("_hot_key"), F.ceil(F.col("_n") / F.lit(max_per_row)).alias("_chunks")
    )
    joined = keyed.join(hot, keyed[key].eqNullSafe(F.col("_hot_key")), "left")
    chunk = F.when(F.col("_chunks").isNull(), F.lit(0)).otherwise(
        F.pmod(F.xxhash64(*columns), F.col("_chunks"))
    ).cast("int")
    return joined.withColumn("chunk", chunk).groupBy(key, "chunk").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.array_sort(F.collect_list(F.struct(*columns))).alias(alias),
    )


def counts_by(events: DataFrame, key: str, distinct: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """``key, n_events`` plus one exact distinct count per (column, alias).

    Null keys form one group. Distinct counts skip nulls and are computed by
    Spark's two-phase distinct aggregation, so a hot key is spread over tasks.
    """
    aggs = [F.count(F.lit(1)).alias("n_events")] + [F.count_distinct(c).alias(a) for c, a in distinct]
    return events.groupBy(key).agg(*aggs)


def click_counts_by_channel(events: DataFrame) -> DataFrame:
    """Per channel and app key: events and distinct non-null devices (null keys are groups)."""
    return events.groupBy("ch", "ak").agg(
        F.count(F.lit(1)).alias("n_events"), F.count_distinct("udid").alias("n_devices")
    )


def click_sessions(events: DataFrame) -> DataFrame:
    """Per session id: first and last event time, events, distinct operations, apps and devices.

    Event time is ``ts`` read as epoch milliseconds (null when not an
    integer). Events without a session id form one row with a null ``sid``.
    Sessions are bounded groups, and every measure is combined per task
    before the shuffle.
    """
    ts = F.col("ts").try_cast("bigint")
    return events.withColumn("_ts", ts).groupBy("sid").agg(
        F.min("_ts").alias("first_ts"),
        F.max("_ts").alias("last_ts"),
        F.count(F.lit(1)).alias("n_events"),
        F.count_distinct("op").alias("n_ops"),
        F.count_distinct("ak").alias("n_apps"),
        F.count_distinct("udid").alias("n_devices"),
    )


def distinct_devices_by_app(events: DataFrame) -> DataFrame:
    """Exact distinct non-null devices per app key (0 when none)."""
    return events.groupBy("ak").agg(F.count_distinct("udid").alias("n_devices"))


def approx_distinct_devices_by_app(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct devices per app key."""
    return events.groupBy("ak").agg(F.approx_count_distinct("udid", rsd).cast("bigint").alias("approx_devices"))


def extract_param(events: DataFrame, name: str, keep: Sequence[str] = ("line_id",), alias: str = "value") -> DataFrame:
    """Text of one payload entry per event; null when absent."""
    return events.select(*keep, ev.param_value(F.col("param"), name).alias(alias))


def with_data_items(events: DataFrame) -> DataFrame:
    """Adds ``data``: the parsed DATA items, null when absent or not an array."""
    return events.withColumn("data", ev.data_items(F.col("param")))


def extract_data_items(events: DataFrame, keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """One row per DATA item: ``keep`` columns, ``pos`` (0-based) and ``item``."""
    return events.select(*keep, F.posexplode(ev.data_items(F.col("param"))).alias("pos", "item"))


def bad_payloads(events: DataFrame, keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """Rejects table: events whose DATA is present but not an array."""
    return events.where(ev.is_bad_payload(F.col("param"))).select(
        *keep, "ak", "udid", "op", "ts", "param", "uid", "sid", "ip"
    )


def bad_payload_counts_by_app(events: DataFrame) -> DataFrame:
    """Per app key: all events, and those whose DATA payload is not an array."""
    return events.groupBy("ak").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count(F.when(ev.is_bad_payload(F.col("param")), F.lit(1))).alias("n_bad"),
    )


def data_item_counts_by_op(events: DataFrame) -> DataFrame:
    """Per operation: events, events with items, items; no row per item is made."""
    n = F.coalesce(F.size(ev.data_items(F.col("param"))), F.lit(0))
    return events.withColumn("_n", F.greatest(n, F.lit(0))).groupBy("op").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count(F.when(F.col("_n") > 0, F.lit(1))).alias("n_with_items"),
        F.sum("_n").cast("bigint").alias("n_items"),
    )


def with_ab_label(events: DataFrame, keep: Sequence[str] = ("line_id", "ak", "udid")) -> DataFrame:
    """Experiment label: always 'A'; there is no bucketing rule."""
    return events.select(*keep, F.lit("A").alias("ab"))


def param_key_frequencies(events: DataFrame) -> DataFrame:
    """``name, n_events``: how many events carry each payload field name."""
    return (
        events.select(F.explode(F.map_keys(F.col("param"))).alias("name"))
        .groupBy("name")
        .agg(F.count(F.lit(1)).alias("n_events"))
    )


def malformed_line_counts_by_file(lines: DataFrame, value: str = "value") -> DataFrame:
    """Per file: lines and malformed lines."""
    flagged = lines.select("file_name", value, ev.decode_envelope(F.col(value), fields=()).alias("_env")).select(
        "file_name", ev.is_malformed(F.col("_env"), F.col(value)).alias("malformed")
    )
    return flagged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("malformed"), F.lit(1))).alias("n_malformed"),
    )
