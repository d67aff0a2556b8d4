"""Column functions between wire JSON, the wire layer and the typed layer."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolog.schema import FIELDS, PADDING, TYPED_COLUMNS, TYPED_NAMES, WIRE_KEYS, WIRE_SCHEMA

# Epoch milliseconds of 0001-01-01 and 9999-12-31T23:59:59.999, the range a timestamp holds.
_MIN_MS = -62135596800000
_MAX_MS = 253402300799999


def to_wire_json(values: dict[str, Column]) -> Column:
    """Compact JSON text with the 29 wire keys in wire order.

    ``values`` maps wire keys to columns; a key left out is the padding string. Numbers
    and booleans stay unquoted, and a NULL becomes JSON ``null`` rather than a missing key.
    """
    fields = [values.get(k, F.lit(PADDING)).alias(k) for k in WIRE_KEYS]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def parse_wire(json: Column, keys: tuple[str, ...] | None = None) -> Column:
    """Parse message text into the wire struct: each key as a string.

    A JSON number or boolean gives its text, JSON ``null`` or a missing key gives NULL,
    and text that is not valid JSON gives NULL in every field. Reading every key as a
    string keeps messages whose producers disagree on a key's JSON type. ``keys`` narrows
    the struct to the keys a job reads; the parser then skips the other values.
    """
    schema = WIRE_SCHEMA if keys is None else T.StructType([T.StructField(k, T.StringType()) for k in keys])
    return F.from_json(json, schema, {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})


def wire_parser(keys: tuple[str, ...] | None = None):
    """``parse_wire`` for a fixed set of keys, as a function of the message column."""
    return lambda json: parse_wire(json, keys)


def keys_for(columns) -> tuple[str, ...]:
    """The wire keys, in wire order, that the typed ``columns`` are decoded from
    (``IdDrone`` always, since it decides the kind)."""
    wanted = {"IdDrone"}
    by_column = {f.column: f.wire for f in FIELDS}
    for name in columns:
        if name in ("event_time", "violation_time_text"):
            wanted.add("ViolationTime")
        elif name != "kind":
            wanted.add(by_column[name])
    return tuple(k for k in WIRE_KEYS if k in wanted)


def wire_number(value: Column) -> Column:
    """A wire value read as a number: NULL when missing or not written as a decimal number.

    A cast alone would also take ``NaN``, ``Infinity`` and suffixes such as ``12D``.
    """
    return F.when(value.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"), value.try_cast(T.DoubleType()))


def whole_number(value: Column, spark_type: T.DataType) -> Column:
    """A wire value as an integer, also when written as ``12.0`` or ``1.2e1``; NULL for others."""
    number = wire_number(value)
    return F.coalesce(value.try_cast(spark_type), F.when(number == F.rint(number), number.try_cast(spark_type)))


def wire_drone_id(wire: Column) -> Column:
    """``IdDrone`` as a BIGINT: -1 for tickets, NULL when missing or not an integer."""
    return wire["IdDrone"].try_cast(T.LongType())


def message_kind(wire: Column) -> Column:
    """``ticket`` when ``IdDrone`` is -1, ``telemetry`` for any other integer, else NULL."""
    drone = wire_drone_id(wire)
    return F.when(drone == -1, F.lit("ticket")).when(drone.isNotNull(), F.lit("telemetry"))


def _epoch_ms_to_timestamp(value: Column) -> Column:
    ms = value.try_cast(T.LongType())
    return F.when(ms.between(_MIN_MS, _MAX_MS), F.timestamp_millis(ms))


def _json_boolean(value: Column) -> Column:
    return F.when(value == "true", F.lit(True)).when(value == "false", F.lit(False))


def typed_columns(wire: Column, columns=None) -> list[Column]:
    """The typed layer's columns, in table order, decoded from a wire struct; ``columns``
    picks a subset (the struct then needs only :func:`keys_for` those columns).

    Nulling follows the kind, never the value: a telemetry ``-1`` (a real disk reading or
    longitude) stays -1, while a ticket's padded drone keys become NULL. A value that
    does not convert becomes NULL instead of raising an error.
    """
    kind = message_kind(wire)
    is_telemetry = kind == "telemetry"
    is_ticket = kind == "ticket"
    by_column = {f.column: f for f in FIELDS}
    wanted = set(TYPED_NAMES if columns is None else columns)
    out: list[Column] = [kind.alias("kind")] if "kind" in wanted else []
    for name, spark_type in TYPED_COLUMNS[1:]:
        if name not in wanted:
            continue
        if name == "event_time":
            expr = F.when(is_telemetry, _epoch_ms_to_timestamp(wire["ViolationTime"]))
        elif name == "violation_time_text":
            expr = F.when(is_ticket, wire["ViolationTime"])
        else:
            field = by_column[name]
            raw = wire[field.wire]
            if isinstance(spark_type, T.BooleanType):
                value = _json_boolean(raw)
            elif isinstance(spark_type, T.StringType):
                value = raw
            elif isinstance(spark_type, T.DoubleType):
                value = wire_number(raw)
            else:
                # Tickets hold text, in which only digits are an integer.
                value = F.when(is_telemetry, whole_number(raw, spark_type)).otherwise(raw.try_cast(spark_type))
            if field.owner == "drone":
                expr = F.when(is_telemetry, value)
            elif field.owner == "ticket":
                expr = F.when(is_ticket, value)
            else:
                expr = F.when(kind.isNotNull(), value)
        out.append(expr.cast(spark_type).alias(name))
    return out


def decode_messages(df, json_col: str = "json", keep: list[str] | None = None):
    """Parse and type the messages of ``json_col``; keeps the ``keep`` columns in front."""
    keep = list(keep or [])
    parsed = df.select(*keep, parse_wire(F.col(json_col)).alias("_wire"))
    return parsed.select(*keep, *typed_columns(F.col("_wire")))


def message_to_json(df, json_col: str = "json"):
    """Add ``json``: each row's wire-key columns as compact JSON in wire order, with
    padding for keys ``df`` does not have."""
    present = {k: F.col(k) for k in WIRE_KEYS if k in df.columns}
    return df.withColumn(json_col, to_wire_json(present))


def json_load(df, json_col: str = "json"):
    """Parse the ``json`` messages into the 29 wire columns (as strings), keeping ``json``."""
    return df.withColumn("_wire", parse_wire(F.col(json_col))).select(
        *df.columns, *[F.col("_wire")[k].alias(k) for k in WIRE_KEYS])


def message_decode(df, json_col: str = "json", keep: list[str] | None = None):
    """The typed layer of ``json`` messages: ``kind``, typed values and NULLs by kind."""
    return decode_messages(df, json_col, keep)
