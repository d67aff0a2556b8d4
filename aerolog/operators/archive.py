"""Archive operators: from hourly archive objects to messages, quarantine and typed rows.

An archive object is one file written by stream delivery, addressed ``yyyy/MM/dd/HH/<name>``
by the UTC hour it arrived in, holding concatenated stream payloads. All operators take
a DataFrame with ``object_path`` and ``content`` columns, so they apply equally to an
object table and to files read with :mod:`aerolog.sources.archive`.

Everything here is narrow (no shuffle): an object's messages are cut out, parsed and
typed inside the task that read it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolog.functions.framing import explode_messages, has_rejected_text, rejected_text, split_messages, split_payloads
from aerolog.functions.hours import hour_of_path, is_hour_object
from aerolog.functions.wire import keys_for, message_kind, typed_columns, whole_number, wire_drone_id, wire_parser
from aerolog.schema import TELEMETRY_STREAM_KEY, TICKET_STREAM_KEY


def hour_objects(objects: DataFrame) -> DataFrame:
    """Objects that lie directly in an hour folder, with their ``hour``.

    Failed deliveries (``processing-failed/...``) and any other layout are left out.
    """
    return (objects.where(is_hour_object(F.col("object_path")))
            .withColumn("hour", hour_of_path(F.col("object_path"))))


def objects_of_hour(objects: DataFrame, hour: str) -> DataFrame:
    """The objects of one hour folder ``yyyy/MM/dd/HH``.

    The prefix test is pushed down to the Parquet scan, so only matching row groups are
    read; the full pattern then drops deeper paths.
    """
    return hour_objects(objects.where(F.col("object_path").startswith(hour.rstrip("/") + "/")))


def archive_messages(objects: DataFrame) -> DataFrame:
    """One row per message of every hour object: ``object_path, hour, msg_index, json``.

    The same content under two paths (a retried delivery) gives its messages under both.
    """
    return explode_messages(hour_objects(objects).select("object_path", "hour", "content"),
                            "content").select("object_path", "hour", "msg_index", "json")


def archive_rejected_text(objects: DataFrame) -> DataFrame:
    """Quarantine: per hour object, the non-blank text outside every complete message."""
    return (hour_objects(objects)
            .select("object_path", rejected_text(F.col("content")).alias("rejected"))
            .where(F.col("rejected").isNotNull()))


def archive_parsed_messages(objects: DataFrame, keys: tuple[str, ...] | None = None) -> DataFrame:
    """``archive_messages`` with each message's wire struct (``keys`` only, default all)
    in ``_wire``, parsed once."""
    return explode_messages(hour_objects(objects).select("object_path", "hour", "content"),
                            "content", parse=wire_parser(keys))


def archive_message_table(objects: DataFrame, columns=None) -> DataFrame:
    """The typed message table of the whole archive, keyed by ``object_path, msg_index``;
    ``columns`` restricts it to some typed columns, and the parse to their keys."""
    keys = None if columns is None else keys_for(columns)
    parsed = archive_parsed_messages(objects, keys)
    return parsed.select("object_path", "hour", "msg_index", *typed_columns(F.col("_wire"), columns))


def archive_records(objects: DataFrame, from_hour: str | None = None, to_hour: str | None = None) -> DataFrame:
    """The stream records that archived text came from: ``hour, key, value``.

    ``from_hour`` and ``to_hour`` (``yyyy/MM/dd/HH``, both inclusive) bound the hours. A
    record with telemetry has the telemetry producer's key, any other the ticket producer's.
    """
    if from_hour:
        objects = objects.where(F.col("object_path") >= from_hour)
    rows = hour_objects(objects)
    if to_hour:
        rows = rows.where(F.col("hour") <= to_hour)
    kinds = F.transform(split_messages(F.col("text")), lambda m: message_kind(wire_parser(("IdDrone",))(m)))
    return rows.select("hour", F.explode(split_payloads(F.col("content"))).alias("text")).select(
        "hour", F.when(F.array_contains(kinds, "telemetry"), TELEMETRY_STREAM_KEY).otherwise(TICKET_STREAM_KEY).alias("key"),
        F.encode("text", "UTF-8").alias("value"))


def archived_readings(objects: DataFrame) -> DataFrame:
    """Telemetry messages of the archive as flight readings, for the flight rules.

    A flight is one drone's messages in one payload; ``flight_id`` starts with the object's
    path. Messages without a time are no readings.
    """
    measures = ("battery", "altitude", "speed", "disk_free", "temperature", "violation_code", "latitude", "longitude")
    columns = ("drone_id", "event_time", *measures)
    payloads = hour_objects(objects).select("object_path", F.posexplode(split_payloads(F.col("content"))).alias("payload", "text"))
    messages = explode_messages(payloads, "text", parse=wire_parser(keys_for(("kind", *columns))))
    typed = messages.select("object_path", "payload", F.sha2("json", 256).alias("message"), *typed_columns(F.col("_wire"), columns))
    return typed.where("drone_id is not null and event_time is not null").select(
        F.concat_ws("/", "object_path", F.col("payload").cast("string"), F.col("drone_id").cast("string")).alias("flight_id"),
        "drone_id", F.unix_millis("event_time").alias("event_time_ms"), "message", *measures)


def archived_flights(objects: DataFrame) -> DataFrame:
    """Telemetry messages of the archive by flight: ``drone_id, start_time, event_time, json,
    battery, latitude, longitude``.

    A flight is one drone's messages in one payload, known by the drone and its first time.
    A payload lies in one object, so the first time is found where the object is read.
    """
    columns = ("drone_id", "event_time", "battery", "latitude", "longitude")
    parse = wire_parser(keys_for(columns))
    parsed = F.transform(split_payloads(F.col("content")), lambda payload: F.transform(
        split_messages(payload), lambda m: F.struct(m.alias("json"), parse(m).alias("wire"))))
    payloads = hour_objects(objects).select(F.explode(parsed).alias("messages")).select(
        F.filter(F.transform("messages", lambda m: F.struct(m["json"].alias("json"), *typed_columns(m["wire"], columns))),
                 lambda m: m["drone_id"].isNotNull() & m["event_time"].isNotNull()).alias("readings"))
    drones = payloads.select("readings", F.explode(F.array_distinct("readings.drone_id")).alias("drone"))
    flights = drones.select(F.filter("readings", lambda m: m["drone_id"] == F.col("drone")).alias("readings"))
    return flights.select(F.array_min("readings.event_time").alias("start_time"), F.explode("readings").alias("m")).select(
        "m.drone_id", "start_time", "m.event_time", "m.json", "m.battery", "m.latitude", "m.longitude")


def arrived_readings(objects: DataFrame) -> DataFrame:
    """``drone_id, event_time_ms`` of every complete message in the archive, once each."""
    messages = archive_parsed_messages(objects, ("IdDrone", "ViolationTime"))
    return messages.select(wire_drone_id(F.col("_wire")).alias("drone_id"),
                           whole_number(F.col("_wire.ViolationTime"), T.LongType()).alias("event_time_ms")).dropna().distinct()


def alert_filter(typed: DataFrame, predicate: Column | str) -> DataFrame:
    """Typed messages for which ``predicate`` is true; NULL is not true."""
    condition = F.expr(predicate) if isinstance(predicate, str) else predicate
    return typed.where(F.coalesce(condition, F.lit(False)))


def hour_message_counts(objects: DataFrame) -> DataFrame:
    """Delivery monitor per hour folder: objects, messages, tickets, telemetry messages
    and objects with rejected text.

    One pass over the objects and one aggregation by hour. Each object yields one row
    per message (or one empty row), and its object-level facts ride on its first row,
    so no count needs a distinct. Partial aggregation keeps the shuffle at one row per
    hour per task, however many objects one hour holds.
    """
    rows = (hour_objects(objects)
            .select("hour", "content", has_rejected_text(F.col("content")).alias("has_rejected")))
    rows = explode_messages(rows, "content", outer=True, parse=wire_parser(keys_for(["kind"])))
    kind = F.when(F.col("json").isNotNull(), typed_columns(F.col("_wire"), ["kind"])[0])
    first = F.col("msg_index").isNull() | (F.col("msg_index") == 0)
    return (rows.select("hour", "json", "has_rejected", first.alias("first"), kind.alias("kind"))
            .groupBy("hour")
            .agg(F.count_if(F.col("first")).alias("n_objects"),
                 F.count("json").alias("n_messages"),
                 F.count_if(F.col("kind") == "ticket").alias("n_tickets"),
                 F.count_if(F.col("kind") == "telemetry").alias("n_telemetry"),
                 F.count_if(F.col("first") & F.col("has_rejected")).alias("n_rejected_objects")))


def archive_list(objects: DataFrame, prefix: str) -> DataFrame:
    """Objects whose path starts with ``prefix`` (case-sensitive, at any depth), with the
    UTF-8 byte length of their content. Failed deliveries match only their own prefix."""
    return (objects.where(F.col("object_path").startswith(prefix))
            .select("object_path", F.octet_length("content").cast("bigint").alias("length")))


def first_object(objects: DataFrame, hour: str) -> DataFrame:
    """The hour's first object: the smallest ``object_path`` in byte order.

    A first pass reads only paths; the chosen path then becomes an equality filter that
    Parquet pushes down, so only that object's content is read.
    """
    in_hour = objects_of_hour(objects, hour)
    first = in_hour.agg(F.min("object_path").alias("p")).first()
    if first is None or first["p"] is None:
        return in_hour.limit(0)
    return objects_of_hour(objects.where(F.col("object_path") == first["p"]), hour)


def delivery_lag(objects: DataFrame) -> DataFrame:
    """Per hour folder: objects, first and last write times, and how long after the hour
    ended the last object was written (seconds; negative when written within the hour).

    Stream delivery buffers records and writes an hour's objects late, sometimes in the
    next hour; this is the monitor for that delay. Only paths and write times are read.
    A folder that names no real date or hour gets NULL lags rather than failing the job.
    """
    rows = hour_objects(objects.select("object_path", "last_modified"))
    day = F.try_to_date(F.substring("hour", 1, 10), "yyyy/MM/dd")
    hh = F.substring("hour", 12, 2).cast("long")
    hour_end = F.when(hh < 24, F.unix_date(day).cast("long") * 86400 + hh * 3600 + 3600)
    lag = F.unix_seconds("last_modified") - hour_end
    return (rows.groupBy("hour")
            .agg(F.count(F.lit(1)).alias("n_objects"),
                 F.min("last_modified").alias("first_written"),
                 F.max("last_modified").alias("last_written"),
                 F.max(lag).alias("max_lag_seconds"),
                 F.count_if(lag >= 0).alias("n_written_after_hour")))
