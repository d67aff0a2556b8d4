"""Per-drone statistics: six per-drone views and the fleet report behind the fleet charts.

Two inputs are supported:

* **wire statistics** (:func:`drone_statistics`) group raw messages by ``IdDrone`` read
  as an integer and average the wire values read as numbers, as an analysis of
  inferred JSON would. Tickets therefore form a group ``-1`` whose means are -1.0, and
  messages without an integer id form a NULL group.
* the **fleet report** (:func:`fleet_report`) takes the typed layer and keeps real drones
  (``kind = 'telemetry'``).

Each is a single hash aggregation with partial (map-side) aggregation: the shuffle carries
one row per drone per task, so one drone holding a third of all messages costs no more
than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolog.functions.wire import parse_wire, wire_drone_id, wire_number

STAT_COLUMNS = ("drone_id", "n_messages", "avg_altitude", "avg_speed", "avg_temperature")
# Typed columns the fleet report reads.
FLEET_INPUTS = ("drone_id", "altitude", "speed", "temperature")


def drone_statistics(messages: DataFrame, json_col: str = "json",
                     by: list[str] | None = None) -> DataFrame:
    """Message count and mean altitude, speed and temperature per ``IdDrone`` of the
    ``json_col`` messages, over the wire layer; all six per-drone views in one pass."""
    by = list(by or [])
    wire = parse_wire(F.col(json_col), ("IdDrone", "DroneAltitude", "Speed", "Temperature"))
    rows = messages.select(*by, wire_drone_id(wire).alias("drone_id"),
                           wire_number(wire["DroneAltitude"]).alias("a"),
                           wire_number(wire["Speed"]).alias("s"),
                           wire_number(wire["Temperature"]).alias("t"))
    return (rows.groupBy(*by, "drone_id")
            .agg(F.count(F.lit(1)).alias("n_messages"),
                 F.avg("a").alias("avg_altitude"),
                 F.avg("s").alias("avg_speed"),
                 F.avg("t").alias("avg_temperature")))


def fleet_report(typed: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per real drone (and per ``by`` columns): message count and mean altitude, speed and
    temperature of its telemetry, NULLs ignored.

    Only telemetry has a typed ``drone_id``; tickets and undecodable messages share the
    NULL group, which is dropped after the aggregation. Filtering on the grouping key
    after the aggregate keeps the message decode from being evaluated twice.
    """
    by = list(by or [])
    return (typed.groupBy(*by, "drone_id")
            .agg(F.count(F.lit(1)).alias("n_messages"),
                 F.avg("altitude").alias("avg_altitude"),
                 F.avg("speed").alias("avg_speed"),
                 F.avg("temperature").alias("avg_temperature"))
            .where(F.col("drone_id").isNotNull()))


# The six per-drone views are projections of the statistics table. Each also takes raw
# messages (a ``json`` column) and aggregates them first.

def _stats(df: DataFrame) -> DataFrame:
    return df if "n_messages" in df.columns else drone_statistics(df)


def drone_message_count(df: DataFrame) -> DataFrame:
    """Messages per drone (a chart caption may call them flights; they are messages)."""
    return _stats(df).select("drone_id", "n_messages")


def drone_avg_altitude(df: DataFrame) -> DataFrame:
    """Mean altitude per drone."""
    return _stats(df).select("drone_id", "avg_altitude")


def drone_avg_temperature_speed(df: DataFrame) -> DataFrame:
    """Mean temperature and mean speed per drone."""
    return _stats(df).select("drone_id", "avg_temperature", "avg_speed")


def drone_avg_speed(df: DataFrame) -> DataFrame:
    """Mean speed per drone."""
    return _stats(df).select("drone_id", "avg_speed")


def drone_avg_temperature(df: DataFrame) -> DataFrame:
    """Mean temperature per drone."""
    return _stats(df).select("drone_id", "avg_temperature")


def drone_avg_altitude_speed(df: DataFrame) -> DataFrame:
    """Mean altitude and mean speed per drone."""
    return _stats(df).select("drone_id", "avg_altitude", "avg_speed")


DRONE_VIEWS = {
    "message_count": drone_message_count,
    "avg_altitude": drone_avg_altitude,
    "avg_temperature_speed": drone_avg_temperature_speed,
    "avg_speed": drone_avg_speed,
    "avg_temperature": drone_avg_temperature,
    "avg_altitude_speed": drone_avg_altitude_speed,
}


def drone_views(stats: DataFrame) -> dict[str, DataFrame]:
    """The six per-drone views, each a projection of one statistics table."""
    return {name: fn(stats) for name, fn in DRONE_VIEWS.items()}


def result_preview(df: DataFrame, order_by: str, n: int = 20) -> DataFrame:
    """The ``n`` leading rows of ``df`` in ``order_by`` order; a repeatable ``show()``.

    ``orderBy`` + ``limit`` plans as a take-ordered: each task keeps its own top ``n``
    and only those reach the final merge.
    """
    return df.orderBy(F.col(order_by).asc_nulls_last()).limit(n)
