"""Jobs over recorded flights in the archive (``flight_archive_objects``).

Beside each job is SQL (DuckDB dialect) stating its result over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolog.operators import archive, flights, ledger
from aerolog.plans.archive_jobs import MESSAGES_SQL
from aerolog.plans.feed_jobs import TELEMETRY_JSON_SQL
from aerolog.plans.message_sql import TYPED_CTE, WIRE_CTES
from aerolog.session import job_folder
from aerolog.sources.stream import stream_publish
from aerolog.sources.tables import read_table


def flight_log(spark: SparkSession, root: str) -> DataFrame:
    """The log of all archived flights: when they flew, how far, and on how much battery."""
    return flights.flight_log(archive.archived_flights(read_table(spark, root, "flight_archive_objects")))


FLIGHT_LOG_SQL = r"""
WITH payloads AS (
  SELECT unnest(regexp_extract_all(content, '(?s)\{(?:[^{}"]|"(?:[^"\\]|\\.)*")*\}(?: \{(?:[^{}"]|"(?:[^"\\]|\\.)*")*\})*')) AS text
  FROM flight_archive_objects
  WHERE regexp_matches(object_path, '^[0-9]{4}/[0-9]{2}/[0-9]{2}/[0-9]{2}/[^/]+$')
), numbered AS (
  SELECT row_number() OVER () AS payload, text FROM payloads
), messages AS (
  SELECT payload, unnest(regexp_extract_all(text, '(?s)\{(?:[^{}"]|"(?:[^"\\]|\\.)*")*\}')) AS json FROM numbered
)
""" + WIRE_CTES.replace("{keys}", "payload") + TYPED_CTE.replace("{keys}", "json, payload") + r"""
, started AS (
  SELECT *, min(event_time) OVER (PARTITION BY payload, drone_id) AS start_time
  FROM typed WHERE kind = 'telemetry' AND event_time IS NOT NULL
), readings AS (
  SELECT drone_id, start_time, event_time, battery, latitude, longitude FROM started
  QUALIFY row_number() OVER (PARTITION BY drone_id, start_time, event_time ORDER BY json) = 1
), places AS (
  SELECT drone_id, start_time, event_time, cos(radians(latitude)) * cos(radians(longitude)) AS x,
         cos(radians(latitude)) * sin(radians(longitude)) AS y, sin(radians(latitude)) AS z
  FROM readings WHERE latitude IS NOT NULL AND longitude IS NOT NULL
), legs AS (
  SELECT drone_id, start_time, sqrt((x - lag(x) OVER w) ** 2 + (y - lag(y) OVER w) ** 2 + (z - lag(z) OVER w) ** 2) AS chord
  FROM places WINDOW w AS (PARTITION BY drone_id, start_time ORDER BY event_time)
), flown AS (
  SELECT drone_id, start_time, sum(2 * 6371 * asin(least(1, chord / 2))) AS km FROM legs WHERE chord IS NOT NULL GROUP BY ALL
), flights AS (
  SELECT drone_id, start_time, max(event_time) AS end_time, count(*) AS n_readings,
         list(battery ORDER BY event_time)[1] - list(battery ORDER BY event_time)[-1] AS battery_used
  FROM readings GROUP BY drone_id, start_time
)
SELECT f.*, coalesce(km, 0) AS distance_km FROM flights f LEFT JOIN flown USING (drone_id, start_time)
"""


def telemetry_resend(spark: SparkSession, root: str, landing: str | None = None) -> DataFrame:
    """Publish the readings that never reached the archive again, one record per flight, to
    close gaps that lost records and cut-off files leave."""
    landing = landing or job_folder(spark, "telemetry_resend")
    arrived = archive.arrived_readings(read_table(spark, root, "flight_archive_objects"))
    missing = ledger.missing_flights(read_table(spark, root, "drone_readings"), arrived)
    stream_publish(missing, landing)
    return spark.read.schema(missing.schema).parquet(landing)


TELEMETRY_RESEND_SQL = (MESSAGES_SQL.replace("archive_objects", "flight_archive_objects")
                        + WIRE_CTES.replace("{keys}", "object_path") + rf"""
, arrived AS (
  SELECT id AS drone_id, TRY_CAST(trim(ViolationTime) AS BIGINT) AS event_time_ms
  FROM ids WHERE regexp_matches(ViolationTime, '^\s*[+-]?[0-9]+\s*$')
), missing AS (
  SELECT DISTINCT r.* FROM drone_readings r ANTI JOIN arrived USING (drone_id, event_time_ms)
)
SELECT flight_id, 'feed-drones' AS key,
       encode(string_agg(CAST({TELEMETRY_JSON_SQL} AS VARCHAR), ' ' ORDER BY event_time_ms)) AS value,
       count(*) AS n_missing, min(event_time_ms) AS first_time_ms, max(event_time_ms) AS last_time_ms
FROM missing GROUP BY flight_id
""")
