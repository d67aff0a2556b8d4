"""Continuous consumers of the message stream, built on Structured Streaming.

Every consumer reads the stream's records (``seq, partition_key, arrival_time, value``)
with its own checkpoint, so each keeps its own position and survives restarts and lost
executors. The same DataFrame functions decode batches and streams, so a backfill over
stored records and the live consumer give the same rows.

Redelivered records repeat a whole record, arrival time included. So each micro-batch is
reduced to the rows to keep, and those already stored by earlier batches for the same
arrival hours are left out (:func:`append_new`). No record is ever too late, and what a
batch compares with is bounded by the hours it touches, not by the age of the stream.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from aerolog.functions.framing import explode_messages, has_rejected_text, rejected_text, split_messages
from aerolog.functions.hours import archive_day_and_hour, archive_hour_key
from aerolog.functions.wire import keys_for, message_kind, typed_columns, wire_drone_id, wire_parser
from aerolog.schema import TYPED_COLUMNS, TYPED_NAMES
from aerolog.sources.stream import stream_subscribe

MESSAGE_KEY = ("seq", "msg_index")


def distinct_records(records: DataFrame) -> DataFrame:
    """A batch of records without redeliveries, which repeat ``seq`` and ``arrival_time``."""
    return records.dropDuplicates(["seq", "arrival_time"])


def payload_text(value: Column) -> Column:
    """A payload's bytes as UTF-8 text; invalid bytes become U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def record_messages(records: DataFrame) -> DataFrame:
    """One row per message of each record: ``seq, msg_index, arrival_time, json``.

    A packed flight gives one row per message; text outside messages gives no row.
    """
    text = records.select("seq", "arrival_time", payload_text(F.col("value")).alias("text"))
    return explode_messages(text, "text").select("seq", "msg_index", "arrival_time", "json")


def typed_record_messages(records: DataFrame, columns=None) -> DataFrame:
    """The typed message table of records, keyed by ``seq, msg_index``; ``columns``
    restricts it to some typed columns, and the parse to their keys."""
    text = records.select("seq", "arrival_time", payload_text(F.col("value")).alias("text"))
    keys = None if columns is None else keys_for(columns)
    msgs = explode_messages(text, "text", parse=wire_parser(keys))
    return msgs.select(*MESSAGE_KEY, "arrival_time", *typed_columns(F.col("_wire"), columns))


def record_quarantine(records: DataFrame) -> DataFrame:
    """Quarantine: records whose payload holds no complete message, or text outside its
    messages, with that text in ``rejected`` ('' for an empty payload)."""
    text = records.select("seq", "partition_key", "arrival_time",
                          payload_text(F.col("value")).alias("text"))
    none = F.size(split_messages(F.col("text"))) == 0
    rest = rejected_text(F.col("text"))
    return (text.where(none | rest.isNotNull())
            .select("seq", "partition_key", "arrival_time", F.coalesce(rest, F.lit("")).alias("rejected")))


def quarantine_counts(records: DataFrame) -> DataFrame:
    """Producer health per partition key and UTC arrival hour: records, records put in
    quarantine (no complete message, or text outside messages) and empty payloads.

    Each record is reduced to two flags inside its task before redeliveries are removed,
    so no payload is shuffled.
    """
    text = payload_text(F.col("value"))
    quarantined = (F.size(split_messages(text)) == 0) | has_rejected_text(text)
    flags = records.select("seq", "arrival_time", "partition_key", quarantined.alias("q"),
                           (F.octet_length("value") == 0).alias("e"))
    rows = distinct_records(flags).select("partition_key", archive_hour_key(F.col("arrival_time")).alias("hour"), "q", "e")
    return (rows.groupBy("partition_key", "hour")
            .agg(F.count(F.lit(1)).alias("n_records"), F.count_if("q").alias("n_quarantined"),
                 F.count_if("e").alias("n_empty")))


def stream_from_latest(records: DataFrame, since) -> DataFrame:
    """Records that arrived at or after ``since`` (a timestamp, ISO text or epoch
    microseconds): a consumer that starts at the tip and ignores the backlog."""
    return records.where(F.col("arrival_time") >= F.timestamp_micros(F.lit(epoch_micros(since))))


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "1 minute")


def _stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """Rows stored by :func:`append_new`, or None before the first batch."""
    try:
        return spark.read.schema(schema).option("basePath", path).parquet(path)
    except AnalysisException:
        return None


def append_new(batch: DataFrame, batch_id: int, path: str, reduce: Callable[[DataFrame], DataFrame],
               key: tuple[str, ...]) -> None:
    """Store the rows that ``reduce`` makes of a micro-batch's records, each ``key`` once.

    Rows need ``arrival_time``. A key that an earlier batch stored with the same arrival
    time is left out; only the batch's own arrival hours are compared. A batch that runs
    again after a failure replaces what it had written.
    """
    hour = F.floor(F.unix_seconds("arrival_time") / 3600).cast("long")
    hours = [r["h"] for r in batch.select(hour.alias("h")).distinct().collect()]
    days = sorted({str(datetime.fromtimestamp(h * 3600, timezone.utc).date()) for h in hours if h is not None})
    rows = reduce(batch).dropDuplicates([*key, "arrival_time"]).withColumns({
        "arrival_hour": hour, "day": F.date_format(F.date_from_unix_date(F.floor(hour / 24).cast("int")), "yyyy-MM-dd"),
        "batch_id": F.lit(batch_id).cast("long")})
    earlier = _stored(batch.sparkSession, path, rows.schema)
    if earlier is not None:
        known = earlier.where(F.col("day").isin(days) & F.col("arrival_hour").isin(hours) & (F.col("batch_id") < batch_id))
        rows = rows.join(known.select(*key, "arrival_time"), [*key, "arrival_time"], "left_anti").select(*rows.columns)
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day", "batch_id").parquet(path))


def _start_new_rows(records: DataFrame, path: str, checkpoint: str, reduce: Callable[[DataFrame], DataFrame],
                    key: tuple[str, ...], available_now: bool, interval: str | None) -> StreamingQuery:
    writer = (records.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, batch_id: append_new(batch, batch_id, path, reduce, key)))
    return _trigger(writer, available_now, interval).start()


# --- typed message table -------------------------------------------------------------

def start_message_table(spark: SparkSession, source: str, table: str, checkpoint: str, available_now: bool = False,
                        interval: str | None = None, max_files: int | None = None) -> StreamingQuery:
    """Split and decode records into the typed table (Parquet, each message once).

    ``max_files`` bounds the files read by one micro-batch, here and in the other
    consumers, so that a long backlog is worked off in steps.
    """
    return _start_new_rows(stream_subscribe(spark, source, max_files_per_trigger=max_files), table, checkpoint,
                           typed_record_messages, MESSAGE_KEY, available_now, interval)


def start_quarantine(spark: SparkSession, source: str, quarantine: str, checkpoint: str, available_now: bool = False,
                     interval: str | None = None, max_files: int | None = None) -> StreamingQuery:
    """Keep records with text outside complete messages (see :func:`record_quarantine`)
    in their own Parquet table, with their own checkpoint."""
    return _start_new_rows(stream_subscribe(spark, source, max_files_per_trigger=max_files), quarantine, checkpoint,
                           record_quarantine, ("seq",), available_now, interval)


_TYPED_SCHEMA = T.StructType([T.StructField("seq", T.LongType()), T.StructField("msg_index", T.IntegerType()),
                              T.StructField("arrival_time", T.TimestampType()),
                              *(T.StructField(name, kind) for name, kind in TYPED_COLUMNS)])


def read_message_table(spark: SparkSession, table: str) -> DataFrame:
    """The typed table written by :func:`start_message_table`."""
    return spark.read.schema(_TYPED_SCHEMA).parquet(table).select(*MESSAGE_KEY, "arrival_time", *TYPED_NAMES)


# --- hourly archive ------------------------------------------------------------------

ARCHIVE_PARTS = ("yyyy", "MM", "dd", "HH")


def hour_parts(arrival_time: Column) -> list[Column]:
    """The archive folder parts ``yyyy, MM, dd, HH`` of an arrival time, in UTC."""
    day, hour = archive_day_and_hour(arrival_time)
    return [F.date_format(day, "yyyy").alias("yyyy"), F.date_format(day, "MM").alias("MM"),
            F.date_format(day, "dd").alias("dd"), F.lpad(hour.cast("string"), 2, "0").alias("HH")]


def stream_archive(records: DataFrame, archive: str, checkpoint: str,
                   available_now: bool = False, interval: str | None = None) -> StreamingQuery:
    """Deliver a stream of records, bytes unchanged and repeats included, into hour
    folders ``yyyy=…/MM=…/dd=…/HH=…`` by UTC arrival hour (Parquet, exactly once).

    The write is narrow: each task writes the hours its records arrived in, so no payload
    is shuffled; a live micro-batch spans one or two hours.
    """
    rows = records.select("seq", "partition_key", "arrival_time", "value", *hour_parts(F.col("arrival_time")))
    writer = (rows.writeStream.format("parquet").partitionBy(*ARCHIVE_PARTS)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _trigger(writer, available_now, interval).start(archive)


def start_hourly_archive(spark: SparkSession, source: str, archive: str, checkpoint: str, available_now: bool = False,
                         interval: str | None = None, max_files: int | None = None) -> StreamingQuery:
    """:func:`stream_archive` of the records landing at ``source``."""
    return stream_archive(stream_subscribe(spark, source, max_files_per_trigger=max_files), archive, checkpoint, available_now, interval)


_ARCHIVE_SCHEMA = ("seq BIGINT, partition_key STRING, arrival_time TIMESTAMP, value BINARY, "
                   "yyyy STRING, MM STRING, dd STRING, HH STRING")


def _archive_rows(spark: SparkSession, archive: str, hour: str | None) -> DataFrame:
    df = spark.read.schema(_ARCHIVE_SCHEMA).parquet(archive)
    if hour:
        y, m, d, h = hour.strip("/").split("/")
        df = df.where((F.col("yyyy") == y) & (F.col("MM") == m) & (F.col("dd") == d) & (F.col("HH") == h))
    return df


def read_hourly_archive(spark: SparkSession, archive: str, hour: str | None = None) -> DataFrame:
    """The archive as ``hour, value`` (hour ``yyyy/MM/dd/HH``), committed batches only;
    ``hour`` reads one hour folder (the filter prunes the other folders)."""
    df = _archive_rows(spark, archive, hour)
    return df.select(F.concat_ws("/", *ARCHIVE_PARTS).alias("hour"), "value")


def archive_objects(spark: SparkSession, archive: str, hour: str | None = None) -> DataFrame:
    """The archive as ``object_path, content`` rows, one per delivered record, so the
    archive jobs (:mod:`aerolog.operators.archive`) run on it unchanged. The path is the
    hour folder, the record's sequence number and where the delivery is stored (a
    redelivered record is a second object); ``hour`` reads one folder only."""
    df = _archive_rows(spark, archive, hour)
    where = F.concat(F.substring(F.md5(F.col("_metadata.file_path")), 1, 12), F.lit("-"),
                     F.col("_metadata.row_index").cast("string"))
    name = F.concat(F.lit("record-"), F.col("seq").cast("string"), F.lit("-"), where)
    path = F.concat_ws("/", *ARCHIVE_PARTS, name)
    return df.select(path.alias("object_path"), payload_text(F.col("value")).alias("content"))


# --- alert outbox --------------------------------------------------------------------

def epoch_micros(ts) -> int:
    """Microseconds since the epoch of a timestamp; a naive datetime counts as UTC."""
    if isinstance(ts, int):
        return ts
    if isinstance(ts, str):
        ts = datetime.fromisoformat(ts)
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    delta = ts - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds


def _stored_since(spark: SparkSession, checkpoint: str) -> int | None:
    try:
        row = spark.read.schema("since_us BIGINT").json(f"{checkpoint}/since").first()
    except AnalysisException:
        return None
    return row["since_us"] if row else None


def keep_since(spark: SparkSession, checkpoint: str, since) -> int:
    """The consumer's start time (epoch microseconds), kept beside its checkpoint.

    The first run stores ``since``; a restart reads it back, so records that arrived
    while the consumer was stopped are still alerted. A restart that asks for another
    start time is refused rather than silently skipping or repeating alerts.
    """
    stored = _stored_since(spark, checkpoint)
    wanted = None if since is None else epoch_micros(since)
    if stored is None:
        if wanted is None:
            raise ValueError("a new alert consumer needs a start time")
        spark.createDataFrame([(wanted,)], "since_us BIGINT").coalesce(1).write.json(f"{checkpoint}/since")
        return wanted
    if wanted is not None and wanted != stored:
        raise ValueError(f"checkpoint started at {stored} us, not {wanted} us")
    return stored


def alert_rows(typed: DataFrame, predicate: Column | str, recipient: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """One notification row per matching message: ``seq, msg_index, drone_id, event_time,
    recipient, alert_id, subject, body``, then the ``keep`` columns. ``alert_id`` depends only on the message key,
    so a mailer can drop any repeat."""
    condition = F.expr(predicate) if isinstance(predicate, str) else predicate
    hits = typed.where(F.coalesce(condition, F.lit(False)))
    utc = F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col("event_time").cast("timestamp_ntz"))
    when = F.coalesce(F.date_format(utc, "yyyy-MM-dd HH:mm:ss"), F.lit("an unknown time"))
    drone = F.coalesce(F.col("drone_id").cast("string"), F.lit("unknown"))
    return hits.select(
        "seq", "msg_index", "drone_id", "event_time", F.lit(recipient).alias("recipient"),
        F.sha2(F.concat_ws(":", F.col("seq").cast("string"), F.col("msg_index").cast("string")), 256).alias("alert_id"),
        F.concat(F.lit("Alert: drone "), drone).alias("subject"),
        F.concat(F.lit("Drone "), drone, F.lit(" matched the alert rule at "), when,
                 F.lit(" UTC (stream record "), F.col("seq").cast("string"),
                 F.lit(", message "), F.col("msg_index").cast("string"), F.lit(").")).alias("body"), *keep)


def alert_outbox(alerts: DataFrame, outbox: str, checkpoint: str,
                 available_now: bool = False, interval: str | None = None) -> StreamingQuery:
    """Write a stream of notification rows (see :func:`alert_rows`) to the outbox, a
    Parquet table a mailer reads; the file sink's log makes each row appear once."""
    writer = (alerts.writeStream.format("parquet")
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _trigger(writer, available_now, interval).start(outbox)


def start_alert_outbox(spark: SparkSession, source: str, outbox: str, checkpoint: str,
                       predicate: Column | str, recipient: str, since=None, available_now: bool = False,
                       interval: str | None = None, max_files: int | None = None) -> StreamingQuery:
    """Alert on messages arriving from ``since`` on that match ``predicate``, writing one
    row per alert to the outbox (Parquet, each alert once). Messages are selected before
    repeats are looked for, so only alerts are shuffled."""
    start = keep_since(spark, checkpoint, since)
    records = stream_from_latest(stream_subscribe(spark, source, max_files_per_trigger=max_files), start)
    return _start_new_rows(
        records, outbox, f"{checkpoint}/query",
        lambda batch: alert_rows(typed_record_messages(batch), predicate, recipient, ("arrival_time",)),
        MESSAGE_KEY, available_now, interval)


_ALERT_SCHEMA = ("seq BIGINT, msg_index INT, drone_id BIGINT, event_time TIMESTAMP, "
                 "recipient STRING, alert_id STRING, subject STRING, body STRING")


def read_alert_outbox(spark: SparkSession, outbox: str) -> DataFrame:
    """The outbox written by :func:`start_alert_outbox`; no rows while nothing was alerted."""
    none = spark.createDataFrame([], _ALERT_SCHEMA)
    stored = _stored(spark, outbox, none.schema)
    return none if stored is None else stored.select(*none.columns)


# --- running reports -----------------------------------------------------------------

_REPORTED = ("altitude", "speed", "temperature")


def record_figures(records: DataFrame) -> DataFrame:
    """Per record and drone: telemetry messages, and count and sum of each measure.

    Redelivered copies within the batch count once. Only the few numbers of each message
    are shuffled, never its text.
    """
    typed = typed_record_messages(records, ("kind", "drone_id", *_REPORTED)).where(F.col("kind") == "telemetry")
    sums = [f(m).cast(t).alias(f"{n}_{m}") for m in _REPORTED for f, t, n in ((F.count, "long", "n"), (F.sum, "double", "sum"))]
    return (typed.dropDuplicates([*MESSAGE_KEY, "arrival_time"]).groupBy("seq", "arrival_time", "drone_id")
            .agg(F.count(F.lit(1)).alias("n"), *sums))


def read_fleet_report(spark: SparkSession, report: str) -> DataFrame:
    """The current fleet report: per drone, messages and mean altitude, speed, temperature."""
    fields = ", ".join(f"n_{m} BIGINT, sum_{m} DOUBLE" for m in _REPORTED)
    rows = spark.read.schema(f"drone_id BIGINT, n BIGINT, {fields}").parquet(report)
    means = [(F.sum(f"sum_{m}") / F.nullif(F.sum(f"n_{m}"), F.lit(0))).alias(f"avg_{m}") for m in _REPORTED]
    return rows.groupBy("drone_id").agg(F.sum("n").alias("n_messages"), *means)


def start_fleet_report(spark: SparkSession, source: str, report: str, checkpoint: str, available_now: bool = False,
                       interval: str | None = None, max_files: int | None = None) -> StreamingQuery:
    """Keep the figures of the fleet report current; :func:`read_fleet_report` adds them up."""
    return _start_new_rows(stream_subscribe(spark, source, max_files_per_trigger=max_files), report, checkpoint,
                           record_figures, ("seq", "drone_id"), available_now, interval)


def record_drone_counts(records: DataFrame) -> DataFrame:
    """Per record: ``seq, arrival_time, drone_id, n`` for each telemetry drone in its payload, computed
    inside the record with array functions (no shuffle)."""
    parsed = F.transform(split_messages(payload_text(F.col("value"))), wire_parser(("IdDrone",)))
    ids = F.transform(parsed, lambda w: F.struct(message_kind(w).alias("k"), wire_drone_id(w).alias("d")))
    tele = F.transform(F.filter(ids, lambda s: s["k"] == "telemetry"), lambda s: s["d"])
    per = F.transform(F.array_distinct(tele), lambda d: F.struct(
        d.alias("drone_id"), F.size(F.filter(tele, lambda x: x == d)).cast("long").alias("n")))
    return records.select("seq", "arrival_time", F.inline(per))


def start_drone_flight_count(spark: SparkSession, source: str, report: str, checkpoint: str, available_now: bool = False,
                             interval: str | None = None, max_files: int | None = None) -> StreamingQuery:
    """Keep flights and telemetry messages per drone current (one record is one flight)."""
    return _start_new_rows(stream_subscribe(spark, source, max_files_per_trigger=max_files), report, checkpoint,
                           record_drone_counts, ("seq", "drone_id"), available_now, interval)


def read_drone_flight_count(spark: SparkSession, report: str) -> DataFrame:
    """Flights and telemetry messages per drone so far."""
    rows = spark.read.schema("drone_id BIGINT, n BIGINT").parquet(report)
    return rows.groupBy("drone_id").agg(F.count(F.lit(1)).alias("n_flights"), F.sum("n").alias("n_messages"))


def record_violations(records: DataFrame) -> DataFrame:
    """Per record and violation code: tickets and telemetry messages. ``code`` is text, ''
    for a code that is missing or no integer, so that redelivered records compare equal."""
    typed = typed_record_messages(records, ("kind", "violation_code")).where(F.col("kind").isNotNull())
    return (typed.dropDuplicates([*MESSAGE_KEY, "arrival_time"])
            .groupBy("seq", "arrival_time", F.coalesce(F.col("violation_code").cast("string"), F.lit("")).alias("code"))
            .agg(F.count_if(F.col("kind") == "ticket").alias("tickets"), F.count_if(F.col("kind") == "telemetry").alias("telemetry")))


def start_violation_report(spark: SparkSession, source: str, report: str, checkpoint: str, available_now: bool = False,
                           interval: str | None = None, max_files: int | None = None) -> StreamingQuery:
    """Keep daily message counts per violation code current."""
    return _start_new_rows(stream_subscribe(spark, source, max_files_per_trigger=max_files), report, checkpoint,
                           record_violations, ("seq", "code"), available_now, interval)


def read_violation_report(spark: SparkSession, report: str) -> DataFrame:
    """Tickets and telemetry messages per UTC arrival date and violation code so far."""
    rows = spark.read.schema("arrival_time TIMESTAMP, code STRING, tickets BIGINT, telemetry BIGINT").parquet(report)
    date, _ = archive_day_and_hour(F.col("arrival_time"))
    return rows.groupBy(date.alias("arrival_date"), F.col("code").try_cast("int").alias("violation_code")).agg(
        F.sum("tickets").alias("n_tickets"), F.sum("telemetry").alias("n_telemetry"))
