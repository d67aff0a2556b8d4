"""Flight packing and the producer's message ledger.

The telemetry producer packs each flight's messages, in time order and one space apart,
into one stream record, and keeps a ledger of the distinct messages it sent so they can
later be compared with what the stream delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolog.operators.messages import telemetry_message, telemetry_to_message
from aerolog.schema import READING_COLUMNS, TELEMETRY_STREAM_KEY


def flight_pack(messages: DataFrame, key: str = TELEMETRY_STREAM_KEY,
                max_messages: int | None = None) -> DataFrame:
    """One record per flight: ``flight_id, key, value`` with ``value`` the UTF-8 bytes of
    the flight's messages ordered by ``event_time_ms`` and joined by single spaces.

    Every reading counts, repeats included. Grouping is by flight, whose size is
    bounded by the flight itself, so no group grows with the fleet or the feed; the
    collect is partial (map-side) before the shuffle.

    ``max_messages`` caps a record: a longer flight is sent as several records of at
    most that many messages, in time order, with a ``chunk`` number (from 0), so no
    single payload grows with the flight either.
    """
    if max_messages is None:
        packed = (messages.groupBy("flight_id")
                  .agg(F.sort_array(F.collect_list(F.struct("event_time_ms", "json"))).alias("m")))
        return packed.select("flight_id", F.lit(key).alias("key"),
                             F.encode(F.array_join(F.col("m.json"), " "), "UTF-8").alias("value"))
    order = Window.partitionBy("flight_id").orderBy("event_time_ms", "json")
    numbered = messages.withColumn(
        "chunk", F.floor((F.row_number().over(order) - 1) / max_messages).cast("int"))
    packed = (numbered.groupBy("flight_id", "chunk")
              .agg(F.sort_array(F.collect_list(F.struct("event_time_ms", "json"))).alias("m")))
    return packed.select("flight_id", "chunk", F.lit(key).alias("key"),
                         F.encode(F.array_join(F.col("m.json"), " "), "UTF-8").alias("value"))


def message_ledger(readings: DataFrame) -> DataFrame:
    """One row per distinct telemetry message: ``json, drone_id``.

    Readings are deduplicated on their message fields (all but ``flight_id``) before
    they are serialised: the shuffle key is the typed values rather than the ~600-byte
    text, repeats collapse map-side, and equal values always give equal text.
    """
    fields = [c for c in READING_COLUMNS if c != "flight_id"]
    distinct = readings.select(*fields).distinct()
    return distinct.select(telemetry_message(distinct).alias("json"), "drone_id")


def ledger_sort(ledger: DataFrame) -> DataFrame:
    """The ledger in ascending order of message text (UTF-8 byte order), a range-
    partitioned global sort."""
    return ledger.orderBy("json")


def missing_flights(readings: DataFrame, arrived: DataFrame) -> DataFrame:
    """The readings that never arrived, packed by flight to be sent again: ``flight_id, key,
    value, n_missing, first_time_ms, last_time_ms``.

    ``arrived`` holds the ``drone_id, event_time_ms`` that did. Equal rows count once, and
    flights that arrived whole give no row.
    """
    missing = readings.join(arrived, ["drone_id", "event_time_ms"], "left_anti").select(*readings.columns).distinct()
    flights = (telemetry_to_message(missing, keep=["flight_id", "event_time_ms"]).groupBy("flight_id")
               .agg(F.sort_array(F.collect_list(F.struct("event_time_ms", "json"))).alias("m")))
    return flights.select("flight_id", F.lit(TELEMETRY_STREAM_KEY).alias("key"),
                          F.encode(F.array_join(F.col("m.json"), " "), "UTF-8").alias("value"),
                          F.size("m").cast("bigint").alias("n_missing"),
                          F.element_at("m.event_time_ms", 1).alias("first_time_ms"),
                          F.element_at("m.event_time_ms", -1).alias("last_time_ms"))
