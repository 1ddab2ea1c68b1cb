"""Click-event jobs over JSON log lines (table ``click_log``).

The queries decode the lines inside their own plan. ``land_click_log``
decodes once and lands events and quarantine together, partitioned by the
``malformed`` flag, for jobs that need both from one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.events import ENVELOPE_SCHEMA
from quarry.operators import events as ops
from quarry.operators.reach import count_returning_devices, devices_by_period
from quarry.session import fresh_dir, read_table, store

LINES = "click_log"

# Default app keys of the app-key jobs: the iOS app and the Android app.
IOS_APP_KEY = "shoply_ios"
ANDROID_APP_KEY = "shoply_android"
DEFAULT_PARAM = "page"


def land_click_log(lines: DataFrame, path: str) -> None:
    """Decode once; write events and malformed lines as one table split by ``malformed``.

    Well-formed rows keep ``line_id`` and the 12 fields; malformed rows keep
    ``line_id, file_name, value`` (the raw text is stored for them only).
    """
    decoded = ops.decode_lines(lines.select("line_id", "file_name", "value"))
    decoded.select(
        "line_id",
        F.when(F.col("malformed"), F.col("file_name")).alias("file_name"),
        F.when(F.col("malformed"), F.col("value")).alias("value"),
        *ops.EVENT_COLUMNS,
        "malformed",
    ).write.mode("errorifexists").partitionBy("malformed").parquet(path)


LANDED_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("value", T.StringType()),
        *ENVELOPE_SCHEMA.fields,
        T.StructField("malformed", T.BooleanType()),
    ]
)


def landed_events(spark: SparkSession, path: str) -> DataFrame:
    """Events of a landed click log (the ``malformed=false`` partition)."""
    landed = spark.read.schema(LANDED_SCHEMA).parquet(path)
    return landed.where(~F.col("malformed")).select("line_id", *ops.EVENT_COLUMNS)


def landed_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Quarantine of a landed click log (the ``malformed=true`` partition)."""
    landed = spark.read.schema(LANDED_SCHEMA).parquet(path)
    return landed.where(F.col("malformed")).select("line_id", "file_name", "value")


def _events(spark: SparkSession, folder: str, fields=ops.EVENT_COLUMNS, keep=("line_id",)) -> DataFrame:
    """Events of the log, decoding only the envelope fields a query uses."""
    return ops.click_events(read_table(spark, folder, LINES, spread=True), keep=keep, fields=fields)


def click_app_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Events of the two app keys and how many of the keys occur.

    Lands the decoded log (events and quarantine) first, then counts from it.
    """
    landed = fresh_dir(spark, "click_app_counts")
    land_click_log(read_table(spark, folder, LINES, spread=True), landed)
    return ops.click_app_counts(landed_events(spark, landed), [IOS_APP_KEY, ANDROID_APP_KEY])


def parse_click_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every well-formed click line as the twelve-field envelope."""
    return _events(spark, folder)


def click_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that are not one envelope object: ``line_id, file_name, value``."""
    return ops.parse_click_events(read_table(spark, folder, LINES, spread=True)).quarantine


def click_counts_by_app(spark: SparkSession, folder: str) -> DataFrame:
    """Events per app key, compared exactly; events without a key form one row."""
    return ops.counts_by(_events(spark, folder, ["ak"], keep=()), "ak")


def click_counts_by_version(spark: SparkSession, folder: str) -> DataFrame:
    """Events and distinct devices per app version."""
    return ops.counts_by(_events(spark, folder, ["av", "udid"], keep=()), "av", [("udid", "n_devices")])


def click_counts_by_op(spark: SparkSession, folder: str) -> DataFrame:
    """Events and distinct devices per operation."""
    return ops.counts_by(_events(spark, folder, ["op", "udid"], keep=()), "op", [("udid", "n_devices")])


def click_counts_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Events and distinct devices per acquisition channel and app key."""
    return ops.click_counts_by_channel(_events(spark, folder, ["ch", "ak", "udid"], keep=()))


def click_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Per session: its time span in epoch milliseconds, events, operations, apps and devices."""
    return ops.click_sessions(_events(spark, folder, ["sid", "ts", "op", "ak", "udid"], keep=()))


def events_per_device(spark: SparkSession, folder: str) -> DataFrame:
    """Events, apps and sessions per device, exposing the skewed device distribution."""
    events = _events(spark, folder, ["udid", "ak", "sid"], keep=())
    return ops.counts_by(events, "udid", [("ak", "n_apps"), ("sid", "n_sessions")])


def distinct_devices_by_app(spark: SparkSession, folder: str) -> DataFrame:
    """Exact number of distinct devices per app key."""
    return ops.distinct_devices_by_app(_events(spark, folder, ["ak", "udid"], keep=()))


def approx_distinct_devices_by_app(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct devices per app key, within a few percent."""
    return ops.approx_distinct_devices_by_app(_events(spark, folder, ["ak", "udid"], keep=()))


def distinct_devices_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct devices per app key for every period of days, from stored counts per day."""
    counts = store(count_returning_devices(_events(spark, folder, ("ak", "udid", "ts"), keep=())), "returning_devices")
    return devices_by_period(counts)


def bad_payload_counts_by_app(spark: SparkSession, folder: str) -> DataFrame:
    """Per app key: events, and events whose DATA payload is not an array."""
    return ops.bad_payload_counts_by_app(_events(spark, folder, ["ak", "param"], keep=()))


def data_item_counts_by_op(spark: SparkSession, folder: str) -> DataFrame:
    """Per operation: events, events with DATA items, and items."""
    return ops.data_item_counts_by_op(_events(spark, folder, ["op", "param"], keep=()))


def filter_by_app(spark: SparkSession, folder: str) -> DataFrame:
    """Events of the iOS app key, matched exactly (case and blanks count)."""
    events = _events(spark, folder, ["ak", "udid", "op", "ts", "av"])
    return ops.filter_by_app(events, IOS_APP_KEY).select("line_id", "ak", "udid", "op", "ts", "av")


def union_app_events(spark: SparkSession, folder: str) -> DataFrame:
    """Events of the iOS app key followed by those of the Android key, every row kept."""
    events = _events(spark, folder, ["ak", "udid", "op", "ts"])
    return ops.union_app_events(events, IOS_APP_KEY, ANDROID_APP_KEY)


def events_by_device(spark: SparkSession, folder: str) -> DataFrame:
    """All events of each device in one row, as (line_id, op, ts) entries."""
    keyed = ops.key_by(_events(spark, folder, ["udid", "op", "ts"]), "udid").select(
        "key", "event.line_id", "event.op", "event.ts"
    )
    return ops.group_records(keyed, ["line_id", "op", "ts"]).withColumnRenamed("key", "udid")


# Most events of one device kept in one row by the chunked variant.
MAX_EVENTS_PER_ROW = 100_000


def events_by_device_chunked(spark: SparkSession, folder: str) -> DataFrame:
    """Events of each device gathered in rows of at most about 100,000 events.

    Devices with more events are split into several chunks, so a hot device
    neither overloads one task nor exceeds the limits of a single row.
    """
    keyed = ops.key_by(_events(spark, folder, ["udid", "op", "ts"]), "udid").select(
        "key", "event.line_id", "event.op", "event.ts"
    )
    grouped = ops.group_records_chunked(keyed, ["line_id", "op", "ts"], max_per_row=MAX_EVENTS_PER_ROW)
    return grouped.withColumnRenamed("key", "udid")


def extract_param(spark: SparkSession, folder: str) -> DataFrame:
    """The 'page' payload entry of every event, as text."""
    return ops.extract_param(_events(spark, folder, ["param"]), DEFAULT_PARAM)


def extract_data_items(spark: SparkSession, folder: str) -> DataFrame:
    """One row per item of every event's DATA payload array."""
    return ops.extract_data_items(_events(spark, folder, ["param"]))


def bad_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Rejects table: events whose DATA payload is present but not an array."""
    return ops.bad_payloads(_events(spark, folder, ["ak", "udid", "op", "ts", "param", "uid", "sid", "ip"]))


def with_ab_label(spark: SparkSession, folder: str) -> DataFrame:
    """Every event with its experiment label, which is always 'A'."""
    return ops.with_ab_label(_events(spark, folder, ["ak", "udid"]))


def param_key_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """How many events carry each payload field name."""
    return ops.param_key_frequencies(_events(spark, folder, ["param"], keep=()))


def malformed_line_counts_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per log file: lines, and lines that are not a valid envelope."""
    return ops.malformed_line_counts_by_file(read_table(spark, folder, LINES, spread=True))
