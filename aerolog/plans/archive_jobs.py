"""Jobs over the hourly archive: ``archive_objects`` rows of ``object_path, content``.

Each job takes a session and the folder holding the feed's tables, and returns a lazy
DataFrame; jobs that must leave a table behind write it under the session's shared
folder and return it read back. Beside each job is the SQL that states its result over
the same tables (in DuckDB's dialect), used by the tests as an independent check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolog.functions.hours import hour_of_path, is_hour_object
from aerolog.functions.wire import parse_wire, typed_columns
from aerolog.operators import archive as ops
from aerolog.operators import flights, stats
from aerolog.operators.tickets import TICKET_TABLE_COLUMNS
from aerolog.plans.message_sql import TYPED_CTE, WIRE_CTES
from aerolog.schema import TYPED_COLUMNS, TYPED_NAMES, WIRE_KEYS
from aerolog.session import job_folder
from aerolog.sources import archive as files
from aerolog.sources.dump import read_dump
from aerolog.sources.stream import stream_publish
from aerolog.sources.tables import read_table

# The alert rule used when the caller gives none: readings whose plate could not be
# identified. It is an example rule, chosen for the tests.
EXAMPLE_ALERT_RULE = "identifiable = false"


def _objects(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "archive_objects")


def latest_hour(objects: DataFrame) -> str | None:
    """The most recent hour folder holding an object: the "current hour" of the archive.

    Only paths are read; the answer is one string.
    """
    row = (objects.select("object_path").where(is_hour_object(F.col("object_path")))
           .agg(F.max(hour_of_path(F.col("object_path"))).alias("h")).first())
    return row["h"] if row else None


# --- replay and flight faults --------------------------------------------------------

def archive_replay(spark: SparkSession, root: str, from_hour: str | None = None, to_hour: str | None = None,
                   landing: str | None = None) -> DataFrame:
    """Publish the stream records of archived hours again, for consumers that were down
    longer than the stream keeps its records. Both hours are inclusive."""
    landing = landing or job_folder(spark, "archive_replay")
    stream_publish(ops.archive_records(_objects(spark, root), from_hour, to_hour), landing)
    return spark.read.schema("hour STRING, key STRING, value BINARY").parquet(landing)


ARCHIVE_REPLAY_SQL = r"""
WITH runs AS (
  SELECT object_path[1:13] AS hour,
         unnest(regexp_extract_all(content, '(?s)\{(?:[^{}"]|"(?:[^"\\]|\\.)*")*\}(?: \{(?:[^{}"]|"(?:[^"\\]|\\.)*")*\})*')) AS text
  FROM archive_objects
  WHERE regexp_matches(object_path, '^[0-9]{4}/[0-9]{2}/[0-9]{2}/[0-9]{2}/[^/]+$')
), ids AS (
  SELECT hour, text, list_transform(regexp_extract_all(text, '(?s)\{(?:[^{}"]|"(?:[^"\\]|\\.)*")*\}'),
    lambda m: CASE WHEN json_valid(m) AND regexp_matches(json_extract_string(m, '$.IdDrone'), '^\s*[+-]?[0-9]+\s*$')
                   THEN TRY_CAST(trim(json_extract_string(m, '$.IdDrone')) AS BIGINT) END) AS drones
  FROM runs
)
SELECT hour, CASE WHEN len(list_filter(drones, lambda d: d <> -1)) > 0 THEN 'feed-drones' ELSE 'feed-tickets' END AS key,
       encode(text) AS value
FROM ids
"""


def hourly_flight_faults(spark: SparkSession, root: str) -> DataFrame:
    """Per archive hour, flights and those that break a flight rule: bursts of faulty
    flights show in the hour they arrive."""
    readings = ops.archived_readings(read_table(spark, root, "flight_archive_objects"))
    return flights.hourly_flight_faults(readings, read_table(spark, root, "flight_rules"))


# --- messages and quarantine -------------------------------------------------------

def write_quarantine(objects: DataFrame, path: str) -> None:
    """Keep the text outside every complete message, per hour object, as a Parquet table
    (``object_path, rejected``): nothing an object holds is silently dropped."""
    ops.archive_rejected_text(objects).write.mode("errorifexists").parquet(path)


def archive_messages(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Every hour object's JSON messages with the object and position they came from.

    Text outside the messages gives no row; it is written to ``quarantine`` (default: a
    new folder under the shared root) before the messages are returned.
    """
    objects = _objects(spark, root)
    write_quarantine(objects, quarantine or job_folder(spark, "archive_quarantine"))
    return ops.archive_messages(objects)


def archive_rejected_text(spark: SparkSession, root: str) -> DataFrame:
    """Per hour object, the text that belongs to no complete message."""
    return ops.archive_rejected_text(_objects(spark, root))


def write_message_table(typed: DataFrame, path: str) -> None:
    """Write the typed message table as Parquet partitioned by ``hour``.

    Rows are rebalanced by hour first: adaptive execution coalesces small hours into one
    task and splits a busy hour over several, so files come out near the advisory
    partition size whatever the spread of rows over hours.
    """
    (typed.hint("rebalance", "hour")
     .write.mode("errorifexists").partitionBy("hour").parquet(path))


def read_message_table(spark: SparkSession, path: str) -> DataFrame:
    """The typed table written by :func:`write_message_table`, in table column order."""
    schema = T.StructType([T.StructField("object_path", T.StringType()), T.StructField("msg_index", T.IntegerType()),
                           *(T.StructField(name, kind) for name, kind in TYPED_COLUMNS), T.StructField("hour", T.StringType())])
    df = spark.read.schema(schema).option("basePath", path).parquet(path)
    return df.select("object_path", "hour", "msg_index", *TYPED_NAMES)


def archive_message_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Split, parse and type every archived message and write the table by hour, with
    the text outside messages kept in ``<out>_quarantine``."""
    out = out or job_folder(spark, "archive_message_table")
    objects = _objects(spark, root)
    write_message_table(ops.archive_message_table(objects), out)
    write_quarantine(objects, f"{out}_quarantine")
    return read_message_table(spark, out)


def archive_dump_load(spark: SparkSession, path: str) -> DataFrame:
    """The tickets of one very large file of messages, read in parts: ``msg_no``, the message's
    place in the file, and the ticket table's columns."""
    names = [name for name, _ in TICKET_TABLE_COLUMNS]
    return read_dump(spark, path).select("msg_no", *typed_columns(parse_wire(F.col("json")), names)).select("msg_no", *names)


# --- statistics ----------------------------------------------------------------------

def archive_drone_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Per-drone message count and mean altitude, speed and temperature over every message
    of every hour object, read from the wire values; tickets form drone -1."""
    return stats.drone_statistics(ops.archive_messages(_objects(spark, root))).select(*stats.STAT_COLUMNS)


def fleet_report(spark: SparkSession, root: str) -> DataFrame:
    """Per real drone: message count and mean altitude, speed and temperature."""
    typed = ops.archive_message_table(_objects(spark, root), stats.FLEET_INPUTS)
    return stats.fleet_report(typed).select(*stats.STAT_COLUMNS)


def hourly_fleet_report(spark: SparkSession, root: str) -> DataFrame:
    """The fleet report per archive hour (arrival hour, not event time)."""
    typed = ops.archive_message_table(_objects(spark, root), stats.FLEET_INPUTS)
    return stats.fleet_report(typed, by=["hour"]).select("hour", *stats.STAT_COLUMNS)


def result_preview(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The fleet report's ``n`` rows with the smallest drone ids, in drone order."""
    return stats.result_preview(fleet_report(spark, root), "drone_id", n)


def archive_hour_message_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per hour folder: objects, messages, tickets, telemetry and rejected objects."""
    return ops.hour_message_counts(_objects(spark, root)).select(
        "hour", "n_objects", "n_messages", "n_tickets", "n_telemetry", "n_rejected_objects")


def archive_hour_statistics(spark: SparkSession, root: str, hour: str | None = None) -> DataFrame:
    """Per-drone statistics (as :func:`archive_drone_statistics`) over every object of one
    hour (default: the latest hour in the archive)."""
    objects = _objects(spark, root)
    hour = hour or latest_hour(objects)
    if hour is None:
        return stats.drone_statistics(ops.archive_messages(objects.limit(0))).select(*stats.STAT_COLUMNS)
    return stats.drone_statistics(ops.archive_messages(ops.objects_of_hour(objects, hour))).select(
        *stats.STAT_COLUMNS)


def archive_hour_drone_views(spark: SparkSession, root: str, hour: str | None = None) -> dict[str, DataFrame]:
    """The six per-drone views of one hour, each a projection of one aggregate."""
    return stats.drone_views(archive_hour_statistics(spark, root, hour))


def archive_first_file_statistics(spark: SparkSession, root: str, hour: str | None = None) -> DataFrame:
    """Per-drone statistics of the hour's first object only (smallest path), for
    comparison with results computed from a single delivered file."""
    objects = _objects(spark, root)
    hour = hour or latest_hour(objects)
    first = ops.first_object(objects, hour) if hour else objects.limit(0)
    return stats.drone_statistics(ops.archive_messages(first)).select(*stats.STAT_COLUMNS)


def archive_delivery_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per hour folder: objects and how late after the hour they were written."""
    return ops.delivery_lag(_objects(spark, root)).select(
        "hour", "n_objects", "first_written", "last_written", "max_lag_seconds", "n_written_after_hour")


# --- alerts, listing, export, inference ---------------------------------------------

def archive_alert_backfill(spark: SparkSession, root: str,
                           predicate: Column | str = EXAMPLE_ALERT_RULE) -> DataFrame:
    """Apply an alert rule to every archived message: the alert consumer as a batch."""
    typed = ops.archive_message_table(_objects(spark, root))
    return ops.alert_filter(typed, predicate).select("object_path", "msg_index", "drone_id", "event_time")


def archive_list(spark: SparkSession, root: str, prefix: str | None = None) -> DataFrame:
    """Objects under a month or hour prefix (default: the latest hour's month) with
    their byte length."""
    objects = _objects(spark, root)
    if prefix is None:
        hour = latest_hour(objects)
        prefix = hour[:8] if hour else ""
    return ops.archive_list(objects, prefix)


def hour_wire_rows(objects: DataFrame, hour: str) -> DataFrame:
    """The hour's messages as 29 wire-string columns, in wire order."""
    messages = ops.archive_messages(ops.objects_of_hour(objects, hour))
    wire = messages.select(parse_wire(F.col("json")).alias("w"))
    return wire.select(*[F.col("w")[k].alias(k) for k in WIRE_KEYS])


def archive_hour_csv_export(spark: SparkSession, root: str, hour: str | None = None,
                            target: str | None = None, mode: str = "error") -> DataFrame:
    """Export one hour's messages as CSV in the wire layout, then reload the export.

    The export is read back twice: with inferred types (whatever inference finds, for
    exploratory use), and with every column as a string, which is returned
    and holds exactly the exported rows.
    """
    objects = _objects(spark, root)
    hour = hour or latest_hour(objects)
    target = target or job_folder(spark, "archive_hour_csv_export")
    rows = hour_wire_rows(objects, hour) if hour else hour_wire_rows(objects.limit(0), "0000/00/00/00")
    files.csv_export(rows, target, mode=mode)
    files.csv_infer_scan(spark, target)
    return files.csv_string_scan(spark, target)


def archive_schema_infer(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The archived messages read with a schema inferred from all of them, as the
    exploratory reads do, instead of the fixed wire layout.

    Messages are written once as JSON lines (line breaks between tokens become spaces)
    and read back by Spark's JSON source, whose inference is a distributed pass over
    every message. Keys whose JSON type differs between messages widen to strings;
    columns come out sorted by name.
    """
    out = out or job_folder(spark, "archive_schema_infer")
    lines = ops.archive_messages(_objects(spark, root)).select(F.regexp_replace("json", r"[\r\n]", " "))
    lines.write.mode("errorifexists").text(out)
    return spark.read.json(out)


def inferred_schema_fields(spark: SparkSession, root: str) -> DataFrame:
    """The inferred schema as rows of ``column_name, data_type``."""
    schema = archive_schema_infer(spark, root).schema
    return spark.createDataFrame([(f.name, f.dataType.simpleString()) for f in schema.fields],
                                 "column_name string, data_type string")


# --- result SQL (DuckDB) -------------------------------------------------------------

# Hour objects and their messages, numbered from 0 in text order.
MESSAGES_SQL = r"""
WITH hour_objects AS (
  SELECT object_path, substr(object_path, 1, 13) AS hour, content
  FROM archive_objects
  WHERE regexp_matches(object_path, '^[0-9]{4}/[0-9]{2}/[0-9]{2}/[0-9]{2}/[^/]+$')
), split AS (
  SELECT object_path, hour,
         regexp_extract_all(content, '(?s)\{(?:[^{}"]|"(?:[^"\\]|\\.)*")*\}') AS msgs
  FROM hour_objects
), messages AS (
  SELECT object_path, hour,
         CAST(unnest(range(len(msgs))) AS INTEGER) AS msg_index,
         unnest(msgs) AS json
  FROM split
)
"""

WIRE_SQL = MESSAGES_SQL + WIRE_CTES.replace("{keys}", "object_path, hour, msg_index")
TYPED_SQL = WIRE_SQL + TYPED_CTE.replace("{keys}", "object_path, hour, msg_index")

ARCHIVE_MESSAGES_SQL = MESSAGES_SQL + "SELECT object_path, hour, msg_index, json FROM messages"

ARCHIVE_REJECTED_TEXT_SQL = r"""
WITH rest AS (
  SELECT object_path,
         regexp_replace(
           regexp_replace(content, '(?s)\{(?:[^{}"]|"(?:[^"\\]|\\.)*")*\}', '', 'g'),
           '^\s+|\s+$', '', 'g') AS rejected
  FROM archive_objects
  WHERE regexp_matches(object_path, '^[0-9]{4}/[0-9]{2}/[0-9]{2}/[0-9]{2}/[^/]+$')
)
SELECT object_path, rejected FROM rest WHERE rejected <> ''
"""

ARCHIVE_MESSAGE_TABLE_SQL = TYPED_SQL + "SELECT * FROM typed"

# Per-drone statistics over wire values; tickets form group -1.
_WIRE_STATS_SELECT = r"""
SELECT id AS drone_id, CAST(count(*) AS BIGINT) AS n_messages,
       avg(TRY_CAST(DroneAltitude AS DOUBLE)) AS avg_altitude,
       avg(TRY_CAST(Speed AS DOUBLE)) AS avg_speed,
       avg(TRY_CAST(Temperature AS DOUBLE)) AS avg_temperature
FROM kinds
"""

ARCHIVE_DRONE_STATISTICS_SQL = WIRE_SQL + _WIRE_STATS_SELECT + "GROUP BY id"

_LATEST_HOUR_SQL = r"""(SELECT max(substr(object_path, 1, 13)) FROM archive_objects
   WHERE regexp_matches(object_path, '^[0-9]{4}/[0-9]{2}/[0-9]{2}/[0-9]{2}/[^/]+$'))"""

ARCHIVE_HOUR_STATISTICS_SQL = (WIRE_SQL + _WIRE_STATS_SELECT
                               + "WHERE hour = " + _LATEST_HOUR_SQL + " GROUP BY id")

ARCHIVE_FIRST_FILE_STATISTICS_SQL = (
    WIRE_SQL + _WIRE_STATS_SELECT
    + "WHERE object_path = (SELECT min(object_path) FROM archive_objects WHERE substr(object_path, 1, 13) = "
    + _LATEST_HOUR_SQL
    + " AND regexp_matches(object_path, '^[0-9]{4}/[0-9]{2}/[0-9]{2}/[0-9]{2}/[^/]+$')) GROUP BY id")

FLEET_REPORT_SQL = TYPED_SQL + r"""
SELECT drone_id, CAST(count(*) AS BIGINT) AS n_messages,
       avg(altitude) AS avg_altitude, avg(speed) AS avg_speed, avg(temperature) AS avg_temperature
FROM typed WHERE kind = 'telemetry' GROUP BY drone_id
"""

HOURLY_FLEET_REPORT_SQL = TYPED_SQL + r"""
SELECT hour, drone_id, CAST(count(*) AS BIGINT) AS n_messages,
       avg(altitude) AS avg_altitude, avg(speed) AS avg_speed, avg(temperature) AS avg_temperature
FROM typed WHERE kind = 'telemetry' GROUP BY hour, drone_id
"""

RESULT_PREVIEW_SQL = TYPED_SQL + r"""
SELECT drone_id, CAST(count(*) AS BIGINT) AS n_messages,
       avg(altitude) AS avg_altitude, avg(speed) AS avg_speed, avg(temperature) AS avg_temperature
FROM typed WHERE kind = 'telemetry' GROUP BY drone_id ORDER BY drone_id LIMIT 20
"""

ARCHIVE_HOUR_MESSAGE_COUNTS_SQL = TYPED_SQL + r"""
, per_object AS (
  SELECT object_path, count(*) AS n_messages,
         count(*) FILTER (WHERE kind = 'ticket') AS n_tickets,
         count(*) FILTER (WHERE kind = 'telemetry') AS n_telemetry
  FROM typed GROUP BY object_path
), rejected AS (
  SELECT object_path,
         regexp_replace(
           regexp_replace(content, '(?s)\{(?:[^{}"]|"(?:[^"\\]|\\.)*")*\}', '', 'g'),
           '^\s+|\s+$', '', 'g') <> '' AS has_rejected
  FROM hour_objects
)
SELECT o.hour,
       CAST(count(*) AS BIGINT) AS n_objects,
       CAST(coalesce(sum(p.n_messages), 0) AS BIGINT) AS n_messages,
       CAST(coalesce(sum(p.n_tickets), 0) AS BIGINT) AS n_tickets,
       CAST(coalesce(sum(p.n_telemetry), 0) AS BIGINT) AS n_telemetry,
       CAST(count(*) FILTER (WHERE r.has_rejected) AS BIGINT) AS n_rejected_objects
FROM hour_objects o
LEFT JOIN per_object p USING (object_path)
JOIN rejected r USING (object_path)
GROUP BY o.hour
"""

ARCHIVE_ALERT_BACKFILL_SQL = TYPED_SQL + r"""
SELECT object_path, msg_index, drone_id, event_time FROM typed WHERE identifiable = false
"""

ARCHIVE_LIST_SQL = r"""
SELECT object_path, CAST(octet_length(encode(content)) AS BIGINT) AS length
FROM archive_objects
WHERE starts_with(object_path, substr(""" + _LATEST_HOUR_SQL + r""", 1, 8))
"""

# Empty strings read back from the CSV export as NULL, like missing keys.
ARCHIVE_HOUR_CSV_EXPORT_SQL = WIRE_SQL + "SELECT " + ", ".join(f"NULLIF({k}, '') AS {k}" for k in WIRE_KEYS) + (
    " FROM kinds WHERE hour = " + _LATEST_HOUR_SQL + "\n")

ARCHIVE_DELIVERY_LAG_SQL = r"""
WITH o AS (
  SELECT substr(object_path, 1, 13) AS hour, last_modified,
         epoch_us(last_modified) // 1000000
           - (epoch(try_strptime(substr(object_path, 1, 13), '%Y/%m/%d/%H')::TIMESTAMP)::BIGINT + 3600) AS lag
  FROM archive_objects
  WHERE regexp_matches(object_path, '^[0-9]{4}/[0-9]{2}/[0-9]{2}/[0-9]{2}/[^/]+$')
)
SELECT hour, CAST(count(*) AS BIGINT) AS n_objects, min(last_modified) AS first_written,
       max(last_modified) AS last_written, max(lag) AS max_lag_seconds,
       CAST(count(*) FILTER (WHERE lag >= 0) AS BIGINT) AS n_written_after_hour
FROM o GROUP BY hour
"""
