"""Jobs over the message stream's records (``stream_records``).

The continuous consumers in :mod:`aerolog.streaming.consumers` run here once over every
available record (``availableNow``) with a fresh checkpoint under the session's shared
folder, and their sink is returned read back. Run the same ``start_*`` functions without
``available_now`` to keep them running; restarting on the same checkpoint resumes where
they stopped, adding nothing twice and losing nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolog.functions.wire import parse_wire, wire_number
from aerolog.operators import archive, ledger, stats
from aerolog.plans import feed_jobs
from aerolog.plans.message_sql import TYPED_CTE, WIRE_CTES
from aerolog.schema import FIELDS
from aerolog.session import job_folder
from aerolog.sources.tables import read_table, stream_source_path
from aerolog.streaming import compaction, consumers, flight_watch

# The alert rule used when the caller gives none: readings whose plate could not be
# identified. It is an example rule, chosen for the tests.
EXAMPLE_ALERT_RULE = "identifiable = false"
EXAMPLE_RECIPIENT = "fleet-alerts@example.com"


def _source(root: str) -> str:
    return stream_source_path(root, "stream_records")


def stream_message_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Split and decode every record into the typed message table, exactly once."""
    out = out or job_folder(spark, "stream_message_table")
    queries = [consumers.start_message_table(spark, _source(root), f"{out}/table",
                                             f"{out}/_checkpoint/table", available_now=True),
               consumers.start_quarantine(spark, _source(root), f"{out}/quarantine",
                                          f"{out}/_checkpoint/quarantine", available_now=True)]
    for q in queries:
        q.awaitTermination()
    return consumers.read_message_table(spark, f"{out}/table")


def stream_fleet_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The fleet report kept current from the stream, as of the last record."""
    out = out or job_folder(spark, "stream_fleet_report")
    q = consumers.start_fleet_report(spark, _source(root), f"{out}/report", f"{out}/_checkpoint",
                                     available_now=True)
    q.awaitTermination()
    return consumers.read_fleet_report(spark, f"{out}/report").select(
        "drone_id", "n_messages", "avg_altitude", "avg_speed", "avg_temperature")


def stream_drone_flight_count(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Flights (telemetry records) and telemetry messages per drone, from the stream."""
    out = out or job_folder(spark, "stream_drone_flight_count")
    q = consumers.start_drone_flight_count(spark, _source(root), f"{out}/report", f"{out}/_checkpoint",
                                           available_now=True)
    q.awaitTermination()
    return consumers.read_drone_flight_count(spark, f"{out}/report").select(
        "drone_id", "n_flights", "n_messages")


def stream_violation_report(spark: SparkSession, root: str, max_files: int | None = None, out: str | None = None) -> DataFrame:
    """Tickets and telemetry messages per arrival date and violation code, from the stream;
    ``max_files`` bounds the files that one batch takes."""
    out = out or job_folder(spark, "stream_violation_report")
    q = consumers.start_violation_report(spark, _source(root), f"{out}/report", f"{out}/_checkpoint",
                                         available_now=True, max_files=max_files)
    q.awaitTermination()
    return consumers.read_violation_report(spark, f"{out}/report")


def stream_hourly_archive(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Deliver every record into hourly archive folders, and read the archive back."""
    out = out or job_folder(spark, "stream_hourly_archive")
    q = consumers.start_hourly_archive(spark, _source(root), f"{out}/archive", f"{out}/_checkpoint",
                                       available_now=True)
    q.awaitTermination()
    return consumers.read_hourly_archive(spark, f"{out}/archive")


def archive_compaction(spark: SparkSession, root: str, before: str | None = None, out: str | None = None) -> DataFrame:
    """Archive the stream, rewrite its hours earlier than ``before`` (default: all) into few
    large files, and read the whole archive back."""
    out = out or job_folder(spark, "archive_compaction")
    q = consumers.start_hourly_archive(spark, _source(root), f"{out}/archive", f"{out}/_checkpoint", available_now=True)
    q.awaitTermination()
    compaction.compact_archive(spark, f"{out}/archive", before)
    return compaction.read_compacted_archive(spark, f"{out}/archive")


def feed_to_statistics(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The whole way of the feed: publish tickets and flights to one stream, archive it by hour,
    and report per drone from the archive. Tickets form drone -1."""
    out = out or job_folder(spark, "feed_to_statistics")
    feed_jobs.publish_tickets(spark, root, f"{out}/stream")
    feed_jobs.publish_flights(spark, root, f"{out}/stream")
    q = consumers.start_hourly_archive(spark, f"{out}/stream", f"{out}/archive", f"{out}/_checkpoint", available_now=True)
    q.awaitTermination()
    messages = archive.archive_messages(consumers.archive_objects(spark, f"{out}/archive"))
    return stats.drone_statistics(messages).select(*stats.STAT_COLUMNS)


def stream_flight_watch(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every flight's latest reading and broken rules, kept while readings come in."""
    out = out or job_folder(spark, "stream_flight_watch")
    readings = spark.readStream.schema(read_table(spark, root, "drone_readings").schema).parquet(stream_source_path(root, "drone_readings"))
    q = flight_watch.start_flight_watch(readings, read_table(spark, root, "flight_rules"), f"{out}/flights", f"{out}/_checkpoint",
                                        available_now=True)
    q.awaitTermination()
    return flight_watch.read_flight_watch(spark, f"{out}/flights")


def default_since(records: DataFrame) -> int:
    """A start time for the alert consumer when none is given: midnight UTC of the day in
    the middle of the records' arrival span (epoch microseconds). Only arrival times are
    read, and the answer is one number."""
    row = records.agg(F.min(F.unix_micros("arrival_time")).alias("lo"),
                      F.max(F.unix_micros("arrival_time")).alias("hi")).first()
    if row is None or row["lo"] is None:
        return 0
    mid = (row["lo"] + row["hi"]) // 2
    return mid - mid % 86_400_000_000


def stream_alert_outbox(spark: SparkSession, root: str, predicate: Column | str = EXAMPLE_ALERT_RULE,
                        recipient: str = EXAMPLE_RECIPIENT, since=None, out: str | None = None) -> DataFrame:
    """From a start time on, write one notification row per message matching the rule."""
    out = out or job_folder(spark, "stream_alert_outbox")
    if since is None:
        since = default_since(read_table(spark, root, "stream_records"))
    q = consumers.start_alert_outbox(spark, _source(root), f"{out}/outbox", f"{out}/_checkpoint",
                                     predicate, recipient, since, available_now=True)
    q.awaitTermination()
    return consumers.read_alert_outbox(spark, f"{out}/outbox")


def stream_quarantine_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per producer key and arrival hour: records, quarantined records, empty payloads."""
    records = read_table(spark, root, "stream_records")
    return consumers.quarantine_counts(records).select(
        "partition_key", "hour", "n_records", "n_quarantined", "n_empty")


def received_messages(records: DataFrame) -> DataFrame:
    """Distinct telemetry messages received, per drone, two messages being the same when
    all 29 wire values are equal: keys that hold numbers by value, all others as text.

    Each message is reduced to the SHA-256 of its normalised values (numbers in one
    canonical form) before the distinct, so the shuffle carries 32-byte digests instead
    of whole messages. Records are not deduplicated first: a redelivered record repeats
    its messages, which the distinct removes anyway, so payloads are never shuffled.
    """
    msgs = consumers.record_messages(records)
    wire = msgs.select(parse_wire(F.col("json")).alias("w"))
    typed_id = F.col("w.IdDrone").try_cast("bigint")
    norm = [(F.coalesce(wire_number(F.col(f"w.{f.wire}")).cast("string"), F.col(f"w.{f.wire}"))
             if isinstance(f.spark_type, (T.NumericType, T.TimestampType)) else F.col(f"w.{f.wire}")).alias(f.wire) for f in FIELDS]
    digest = F.unhex(F.sha2(F.to_json(F.struct(*norm)), 256))
    telemetry = wire.where(typed_id.isNotNull() & (typed_id != -1))
    return telemetry.select(typed_id.alias("drone_id"), digest.alias("m")).distinct()


def ledger_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Per drone: distinct messages the producer ledger sent, distinct telemetry messages
    the stream delivered, and the difference."""
    sent = (ledger.message_ledger(read_table(spark, root, "drone_readings"))
            .groupBy("drone_id").agg(F.count(F.lit(1)).alias("n_sent")))
    received = (received_messages(read_table(spark, root, "stream_records"))
                .groupBy("drone_id").agg(F.count(F.lit(1)).alias("n_received")))
    both = sent.join(received, "drone_id", "full_outer")
    return both.select("drone_id", F.coalesce("n_sent", F.lit(0)).alias("n_sent"),
                       F.coalesce("n_received", F.lit(0)).alias("n_received"),
                       (F.coalesce("n_sent", F.lit(0)) - F.coalesce("n_received", F.lit(0))).alias("n_missing"))


# --- result SQL (DuckDB) -------------------------------------------------------------

# Distinct records, their payloads as UTF-8 text (each invalid byte becomes U+FFFD), and
# their messages numbered from 0.
STREAM_MESSAGES_SQL = r"""
WITH rec AS (SELECT DISTINCT * FROM stream_records), txt AS (
  SELECT seq, arrival_time,
         coalesce(try(decode(value)),
                  replace(replace(replace(
                    regexp_replace(regexp_replace(CAST(value AS VARCHAR), '\\x[89A-F][0-9A-F]', '�', 'g'),
                                   '\\x[01][0-9A-F]', chr(1), 'g'),
                    '\x7F', chr(127)), '\x22', '"'), '\x5C', '\')) AS content
  FROM rec
), split AS (
  SELECT seq, arrival_time,
         regexp_extract_all(content, '(?s)\{(?:[^{}"]|"(?:[^"\\]|\\.)*")*\}') AS msgs
  FROM txt
), messages AS (
  SELECT seq, arrival_time,
         CAST(unnest(range(len(msgs))) AS INTEGER) AS msg_index,
         unnest(msgs) AS json
  FROM split
)
"""

STREAM_TYPED_SQL = (STREAM_MESSAGES_SQL + WIRE_CTES.replace("{keys}", "seq, msg_index, arrival_time")
                    + TYPED_CTE.replace("{keys}", "seq, msg_index, arrival_time"))

STREAM_MESSAGE_TABLE_SQL = STREAM_TYPED_SQL + "SELECT * FROM typed"

STREAM_FLEET_REPORT_SQL = STREAM_TYPED_SQL + r"""
SELECT drone_id, CAST(count(*) AS BIGINT) AS n_messages,
       avg(altitude) AS avg_altitude, avg(speed) AS avg_speed, avg(temperature) AS avg_temperature
FROM typed WHERE kind = 'telemetry' GROUP BY drone_id
"""

STREAM_DRONE_FLIGHT_COUNT_SQL = STREAM_TYPED_SQL + r"""
SELECT drone_id, CAST(count(DISTINCT seq) AS BIGINT) AS n_flights, CAST(count(*) AS BIGINT) AS n_messages
FROM typed WHERE kind = 'telemetry' GROUP BY drone_id
"""

STREAM_VIOLATION_REPORT_SQL = STREAM_TYPED_SQL + r"""
SELECT CAST(timezone('UTC', arrival_time) AS DATE) AS arrival_date, violation_code,
       count(*) FILTER (WHERE kind = 'ticket') AS n_tickets, count(*) FILTER (WHERE kind = 'telemetry') AS n_telemetry
FROM typed WHERE kind IS NOT NULL GROUP BY 1, 2
"""

STREAM_HOURLY_ARCHIVE_SQL = r"""
SELECT strftime(timezone('UTC', arrival_time), '%Y/%m/%d/%H') AS hour, value FROM stream_records
"""

ARCHIVE_COMPACTION_SQL = STREAM_HOURLY_ARCHIVE_SQL

FEED_TO_STATISTICS_SQL = feed_jobs.TICKET_CELLS_SQL + r"""
SELECT CAST(-1 AS BIGINT) AS drone_id, count(*) AS n_messages, -1.0::DOUBLE AS avg_altitude, -1.0::DOUBLE AS avg_speed, -1.0::DOUBLE AS avg_temperature
FROM data HAVING count(*) > 0
UNION ALL
SELECT drone_id, count(*), avg(altitude), avg(speed), avg(temperature) FROM drone_readings GROUP BY drone_id
"""

STREAM_FLIGHT_WATCH_SQL = f"""
WITH broken AS (SELECT flight_id, sum(n_broken)::BIGINT AS n_broken FROM ({feed_jobs.FLIGHT_RULE_CHECK_SQL}) GROUP BY flight_id),
readings AS (SELECT DISTINCT * FROM drone_readings)
SELECT flight_id, drone_id, count(*) OVER (PARTITION BY flight_id) AS n_readings, event_time_ms AS last_time_ms,
       battery, altitude, latitude, longitude, n_broken
FROM readings JOIN broken USING (flight_id)
QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY event_time_ms DESC) = 1
"""

STREAM_ALERT_OUTBOX_SQL = STREAM_TYPED_SQL + r"""
, since AS (
  SELECT ((min(epoch_us(arrival_time)) + max(epoch_us(arrival_time))) // 2) AS mid FROM stream_records
)
SELECT seq, msg_index, drone_id, event_time, 'fleet-alerts@example.com' AS recipient,
       sha256(CAST(seq AS VARCHAR) || ':' || CAST(msg_index AS VARCHAR)) AS alert_id,
       'Alert: drone ' || coalesce(CAST(drone_id AS VARCHAR), 'unknown') AS subject,
       'Drone ' || coalesce(CAST(drone_id AS VARCHAR), 'unknown') || ' matched the alert rule at '
         || coalesce(strftime(event_time, '%Y-%m-%d %H:%M:%S'), 'an unknown time')
         || ' UTC (stream record ' || CAST(seq AS VARCHAR) || ', message ' || CAST(msg_index AS VARCHAR) || ').' AS body
FROM typed, since
WHERE identifiable = false AND epoch_us(arrival_time) >= mid - mid % 86400000000
"""

LEDGER_RECONCILE_SQL = STREAM_MESSAGES_SQL + WIRE_CTES.replace("{keys}", "seq, msg_index, arrival_time") + r"""
, norm AS (
  SELECT DISTINCT id AS drone_id,
    coalesce(CAST(TRY_CAST(IdDrone AS DOUBLE) AS VARCHAR), IdDrone) AS k1,
    coalesce(CAST(TRY_CAST(NiveauBatterie AS DOUBLE) AS VARCHAR), NiveauBatterie) AS k2,
    coalesce(CAST(TRY_CAST(DroneAltitude AS DOUBLE) AS VARCHAR), DroneAltitude) AS k3,
    coalesce(CAST(TRY_CAST(Speed AS DOUBLE) AS VARCHAR), Speed) AS k4,
    coalesce(CAST(TRY_CAST(DiscSpace AS DOUBLE) AS VARCHAR), DiscSpace) AS k5,
    RegistrationState AS k6,
    coalesce(CAST(TRY_CAST(Temperature AS DOUBLE) AS VARCHAR), Temperature) AS k7,
    coalesce(CAST(TRY_CAST(ViolationTime AS DOUBLE) AS VARCHAR), ViolationTime) AS k8,
    Identifiable AS k9,
    PlateID AS k10,
    coalesce(CAST(TRY_CAST(ViolationCode AS DOUBLE) AS VARCHAR), ViolationCode) AS k11,
    SummonsNumber AS k12,
    coalesce(CAST(TRY_CAST(Latitude AS DOUBLE) AS VARCHAR), Latitude) AS k13,
    coalesce(CAST(TRY_CAST(Longitude AS DOUBLE) AS VARCHAR), Longitude) AS k14,
    PlateType AS k15,
    IssueDate AS k16,
    ViolationLocation AS k17,
    VehicleBodyType AS k18,
    VehicleMake AS k19,
    IssuingAgency AS k20,
    StreetCode1 AS k21,
    StreetCode2 AS k22,
    StreetCode3 AS k23,
    VehicleExpirationDate AS k24,
    ViolationPrecinct AS k25,
    IssuerPrecinct AS k26,
    IssuerCode AS k27,
    IssuerCommand AS k28,
    IssuerSquad AS k29
  FROM kinds WHERE kind = 'telemetry'
), received AS (
  SELECT drone_id, count(*) AS n FROM norm GROUP BY drone_id
), sent AS (
  SELECT drone_id, count(*) AS n FROM (
    SELECT DISTINCT drone_id, battery, altitude, speed, disk_free, temperature, latitude, longitude,
           registration_state, plate_id, violation_code, summons_number, identifiable, event_time_ms
    FROM drone_readings) GROUP BY drone_id
)
SELECT coalesce(s.drone_id, r.drone_id) AS drone_id,
       CAST(coalesce(s.n, 0) AS BIGINT) AS n_sent,
       CAST(coalesce(r.n, 0) AS BIGINT) AS n_received,
       CAST(coalesce(s.n, 0) - coalesce(r.n, 0) AS BIGINT) AS n_missing
FROM sent s FULL OUTER JOIN received r ON s.drone_id = r.drone_id
"""

STREAM_QUARANTINE_COUNTS_SQL = r"""
WITH rec AS (SELECT DISTINCT * FROM stream_records), txt AS (
  SELECT partition_key, arrival_time, value,
         coalesce(try(decode(value)),
                  replace(replace(replace(
                    regexp_replace(regexp_replace(CAST(value AS VARCHAR), '\\x[89A-F][0-9A-F]', '�', 'g'),
                                   '\\x[01][0-9A-F]', chr(1), 'g'),
                    '\x7F', chr(127)), '\x22', '"'), '\x5C', '\')) AS content
  FROM rec
), flags AS (
  SELECT partition_key, strftime(timezone('UTC', arrival_time), '%Y/%m/%d/%H') AS hour,
         len(regexp_extract_all(content, '(?s)\{(?:[^{}"]|"(?:[^"\\]|\\.)*")*\}')) = 0
           OR regexp_matches(regexp_replace(content, '(?s)\{(?:[^{}"]|"(?:[^"\\]|\\.)*")*\}', '', 'g'), '\S') AS q,
         octet_length(value) = 0 AS e
  FROM txt
)
SELECT partition_key, hour, CAST(count(*) AS BIGINT) AS n_records,
       CAST(count(*) FILTER (WHERE q) AS BIGINT) AS n_quarantined,
       CAST(count(*) FILTER (WHERE e) AS BIGINT) AS n_empty
FROM flags GROUP BY partition_key, hour
"""
