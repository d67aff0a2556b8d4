"""Watching flights while their readings come in.

Spark keeps each flight's readings as keyed state. A new reading takes its place by event
time, however late it is, and the flight's row is worked out anew: its latest reading, and how
often it has broken a rule. A flight is one battery run, so its state stays small. Every
micro-batch stores the rows that changed; a flight's last stored row counts.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

FLIGHT_ROW = ("flight_id BIGINT, drone_id BIGINT, n_readings BIGINT, last_time_ms BIGINT, battery INT, altitude INT, "
              "latitude DOUBLE, longitude DOUBLE, n_broken BIGINT")
_LATEST = ("battery", "altitude", "latitude", "longitude")


def _breaks(rule: dict, now: dict, before: dict | None) -> bool:
    """Whether a reading breaks a rule, given the flight's reading before it."""
    if (rule["applies_to"] == "first") != (before is None) or rule["measure"] not in ("value", "change"):
        return False
    value = now.get(rule["field"])
    if rule["measure"] == "change" and value is not None:
        last = (before or {}).get(rule["field"])
        value = None if last is None else value - last
    if not isinstance(value, int | float) or isinstance(value, bool):
        return False
    return value < rule["low"] or (value > rule["high"] if rule["high_inclusive"] else value >= rule["high"])


def flight_row(flight_id: int, texts: set[str], rules: list[dict]) -> tuple:
    """A flight's row from its distinct readings, each as JSON."""
    readings = sorted(map(json.loads, texts), key=lambda reading: reading["event_time_ms"])
    last = readings[-1]
    broken = sum(_breaks(rule, now, before) for before, now in zip([None, *readings], readings) for rule in rules)
    return (flight_id, min(r["drone_id"] for r in readings), len(readings), last["event_time_ms"], *map(last.get, _LATEST), broken)


def start_flight_watch(readings: DataFrame, rules: DataFrame, flights: str, checkpoint: str, available_now: bool = False,
                       interval: str = "1 minute") -> StreamingQuery:
    """Keep the rows of :func:`read_flight_watch` current from a stream of ``readings``.

    ``rules`` is the small table of flight rules, read once at the start. Readings that are
    equal in every column count once. A restart on the same checkpoint goes on where the last
    run stopped.
    """
    known = [row.asDict() for row in rules.collect()]
    names = [field.strip().split(" ")[0] for field in FLIGHT_ROW.split(",")]

    def update(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        texts = set(state.get[0].split("\n")) if state.exists else set()
        for part in parts:
            texts.update(part["reading"])
        state.update(("\n".join(sorted(texts)),))
        yield pd.DataFrame([flight_row(int(key[0]), texts, known)], columns=names, dtype=object)

    def store(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(flights))

    rows = readings.select("flight_id", F.to_json(F.struct(*readings.columns)).alias("reading"))
    changed = rows.groupBy("flight_id").applyInPandasWithState(update, FLIGHT_ROW, "readings STRING", "update", GroupStateTimeout.NoTimeout)
    writer = changed.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(store)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()


def read_flight_watch(spark: SparkSession, flights: str) -> DataFrame:
    """One row per flight as of its last reading: latest time, battery and position, and the
    pairs of reading and rule in which the reading breaks the rule."""
    stored = spark.read.schema(f"{FLIGHT_ROW}, batch_id BIGINT").parquet(flights)
    latest = stored.groupBy("flight_id").agg(F.max_by(F.struct(*stored.columns[1:-1]), "batch_id").alias("row"))
    return latest.select("flight_id", "row.*")
