"""Flight checks: step-by-step changes of recorded flights, measured against flight rules.

A flight is one run of one drone. Its readings are numbered in event-time order (late
arrivals take their place by event time) and compared with their predecessor. Rules say
what a flight's first reading should hold and how each later reading may differ.

Exact repeats are removed first, with a partial (map-side) aggregate, so even a reading
copied into a large share of the table reaches the shuffle once per task. The window
then partitions by ``flight_id``, and the rule counts reuse that partitioning. A flight
is one battery run, bounded by the flight itself, so partitioning by flight never
concentrates a busy drone's many flights in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolog.functions.hours import hour_of_path

DELTA_FIELDS: tuple[tuple[str, str], ...] = (
    ("d_time_ms", "event_time_ms"),
    ("d_battery", "battery"),
    ("d_altitude", "altitude"),
    ("d_disk_free", "disk_free"),
    ("d_latitude", "latitude"),
    ("d_longitude", "longitude"),
)

def _flight_window():
    return Window.partitionBy("flight_id").orderBy("event_time_ms")


def distinct_readings(readings: DataFrame) -> DataFrame:
    """Readings with exact repeats removed; copies collapse in each task before the
    shuffle, whatever share of the table one reading's copies make up."""
    return readings.distinct()


def _change(field: str, w) -> Column:
    """The field's value minus the previous reading's; NULL where either is NULL or the
    difference does not fit the type, instead of failing the job."""
    return F.try_subtract(F.col(field), F.lag(field).over(w))


def flight_step_deltas(readings: DataFrame) -> DataFrame:
    """Step number and the change in time, battery, altitude, disk and position since
    the previous reading of the same flight; NULL at step 0 or when a value is NULL."""
    w = _flight_window()
    deltas = [_change(f, w).alias(name) for name, f in DELTA_FIELDS]
    return distinct_readings(readings).select(
        "flight_id", "drone_id", "event_time_ms",
        (F.row_number().over(w) - 1).cast("int").alias("step"), *deltas)


def _measured(readings: DataFrame, rules: DataFrame, how: str = "inner") -> DataFrame:
    """A row for each reading and rule, with the ``measure`` the rule looks at and whether
    it ``applies``.

    Every numeric column of a reading becomes a row of its value and its change since the
    previous reading; rules are joined on the column's name. Whether the rules are
    broadcast is left to their size. A ``left`` join also keeps readings that no rule is for.
    """
    w = _flight_window()
    fields = [f.name for f in readings.schema if isinstance(f.dataType, T.NumericType) and f.name not in ("flight_id", "drone_id")]
    values = [F.struct(F.lit(f).alias("field"), F.col(f).cast("double").alias("value"),
                       _change(f, w).cast("double").alias("change")) for f in fields]
    # Rules on a column that holds no number, or on none, find an empty measure.
    values.append(F.struct(F.lit("").alias("field"), F.lit(None).cast("double").alias("value"), F.lit(None).cast("double").alias("change")))
    steps = distinct_readings(readings).select(
        "flight_id", "drone_id", "event_time_ms", (F.row_number().over(w) - 1).cast("int").alias("step"),
        F.array(*values).alias("_values"))
    rows = steps.select("flight_id", "drone_id", "event_time_ms", "step", F.inline("_values"))
    known = F.when(F.col("field").isin(fields), F.col("field")).otherwise("")
    # A 'first' rule checks a flight's first reading; any other rule every later one.
    first = F.col("applies_to") == "first"
    measure = F.when(F.col("measure") == "change", F.col("change")).when(F.col("measure") == "value", F.col("value"))
    return rows.join(rules.withColumn("field", known), "field", how).select(
        "flight_id", "drone_id", "event_time_ms", "step", "rule_name", measure.alias("measure"),
        F.when(first, F.col("step") == 0).otherwise(F.col("step") > 0).alias("applies"),
        ((measure < F.col("low")) | F.when(F.col("high_inclusive"), measure > F.col("high"))
         .otherwise(measure >= F.col("high"))).alias("breaks"))


def flight_rule_check(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Per flight and rule: readings checked (rule applies, measure not NULL) and broken,
    zeros included. No rules give no rows.

    The counts reuse the partitioning by flight that the steps need anyway.
    """
    checked = F.col("applies") & F.col("measure").isNotNull()
    return (_measured(readings, rules).groupBy("flight_id", "rule_name")
            .agg(F.min("drone_id").alias("drone_id"), F.count_if(checked).alias("n_checked"),
                 F.count_if(checked & F.col("breaks")).alias("n_broken"))
            .select("flight_id", "drone_id", "rule_name", "n_checked", "n_broken"))


def flight_rule_violations(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Every (reading, rule) the reading breaks, with the offending measure."""
    return _measured(readings, rules).where(F.col("applies") & F.col("breaks")).select(
        "flight_id", "drone_id", "event_time_ms", "step", "rule_name", "measure")


def hourly_flight_faults(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Per archive hour, flights and those that break at least one rule.

    Takes the readings of :func:`aerolog.operators.archive.archived_readings`. Flights of an
    hour with the same drone and first reading time, as in an object delivered twice, are
    one flight, faulty if any copy is.
    """
    broken = F.coalesce(F.col("applies") & F.col("breaks"), F.lit(False))
    flights = _measured(readings, rules, "left").groupBy("flight_id", "drone_id").agg(
        F.min("event_time_ms").alias("start"), F.bool_or(broken).alias("faulty"))
    return (flights.groupBy(hour_of_path(F.col("flight_id")).alias("hour"), "drone_id", "start")
            .agg(F.bool_or("faulty").alias("faulty")).groupBy("hour")
            .agg(F.count(F.lit(1)).alias("n_flights"), F.count_if("faulty").alias("n_faulty")))


EARTH_RADIUS_KM = 6371.0


def great_circle_km(latitude: Column, longitude: Column, to_latitude: Column, to_longitude: Column) -> Column:
    """Distance of two points in degrees on a sphere; NULL if any is
    NULL. Latitudes beyond 90 run on over the pole."""
    across = F.sin(F.radians(to_latitude - latitude) / 2)
    along = F.sin(F.radians(to_longitude - longitude) / 2)
    half_chord = across * across + F.cos(F.radians(latitude)) * F.cos(F.radians(to_latitude)) * along * along
    bounded = F.least(F.lit(1.0), F.greatest(F.lit(0.0), half_chord))
    return F.when(half_chord.isNotNull(), 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(bounded)))


def flight_log(readings: DataFrame) -> DataFrame:
    """One row per flight: its times, readings, battery used and distance flown.

    Takes the readings of :func:`aerolog.operators.archive.archived_flights`. Flights with the
    same drone and first time are copies of one flight. Where their messages for one time
    differ, the first text in byte order counts. Copies within a task collapse before the
    shuffle. A flight is bounded by its battery, so no group grows with the archive.
    """
    flight = ["drone_id", "start_time"]
    once = readings.groupBy(*flight, "event_time").agg(
        F.min(F.struct("json", "battery", "latitude", "longitude")).alias("m"))
    place = F.when(F.col("m.latitude").isNotNull() & F.col("m.longitude").isNotNull(), F.struct("m.latitude", "m.longitude"))
    before = Window.partitionBy(*flight).orderBy("event_time").rowsBetween(Window.unboundedPreceding, -1)
    steps = once.select(*flight, "event_time", F.col("m.battery").alias("battery"), place.alias("place"),
                        F.last(place, ignorenulls=True).over(before).alias("last"))
    km = great_circle_km(F.col("last.latitude"), F.col("last.longitude"), F.col("place.latitude"), F.col("place.longitude"))
    used = F.min_by("battery", "event_time").cast("long") - F.max_by("battery", "event_time")
    return steps.groupBy(*flight).agg(
        F.max("event_time").alias("end_time"), F.count(F.lit(1)).alias("n_readings"), used.alias("battery_used"),
        F.coalesce(F.sum(km), F.lit(0.0)).alias("distance_km")).select(
        *flight, "end_time", "n_readings", "battery_used", "distance_km")
