"""The flight watch equals the batch rule check, whatever the batches and the order of arrival."""

from __future__ import annotations

from aerolog.operators import flights
from aerolog.streaming import flight_watch
from pyspark.sql import functions as F


def test_watch_of_late_and_repeated_readings_over_restarts(spark, tables_dir, scratch):
    readings = spark.read.parquet(f"{tables_dir}/drone_readings.parquet")
    rules = spark.read.parquet(f"{tables_dir}/flight_rules.parquet")
    landing, out = f"{scratch}/in", f"{scratch}/flights"

    def watch():
        stream = spark.readStream.schema(readings.schema).option("maxFilesPerTrigger", "1").parquet(landing)
        flight_watch.start_flight_watch(stream, rules, out, f"{scratch}/checkpoint", available_now=True).awaitTermination()
        return {r.flight_id: r for r in flight_watch.read_flight_watch(spark, out).collect()}

    part = F.pmod(F.xxhash64("flight_id", "event_time_ms"), F.lit(3))
    readings.where(part > 0).repartition(2).write.parquet(landing)
    early = watch()
    readings.where(part == 0).union(readings.limit(50)).coalesce(1).write.mode("append").parquet(landing)
    found = watch()
    assert watch() == found
    checked = flights.flight_rule_check(readings, rules).groupBy("flight_id").agg(F.sum("n_broken").alias("n")).collect()
    assert {i: r.n_broken for i, r in found.items()} == {r.flight_id: r.n for r in checked}
    assert any(early[i].n_broken > found[i].n_broken for i in early)
    once = readings.distinct().groupBy("flight_id").agg(F.count(F.lit(1)).alias("n"), F.max("event_time_ms").alias("last")).collect()
    assert {i: (r.n_readings, r.last_time_ms) for i, r in found.items()} == {r.flight_id: (r.n, r.last) for r in once}
