"""Message layouts shared by every job.

Two layers describe one message:

* the **wire layer**: the 29 JSON keys, in the order both producers write them, all
  read as strings so that a key carrying a number in one message and a string in
  another never loses data;
* the **typed layer**: snake_case columns with real types, NULL where a value does
  not apply to the message's kind, and a ``kind`` tag (``ticket`` or ``telemetry``).

One field table drives both, so the wire order, the typed names and the typing rules
cannot drift apart.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Field:
    """One wire key and the typed column it decodes to.

    ``owner`` says which kind of message fills the key: ``drone`` keys hold data only in
    telemetry (tickets pad them with ``"-1"``), ``ticket`` keys only in tickets
    (telemetry pads them), and ``both`` keys carry data in either kind.
    """

    wire: str
    column: str
    spark_type: T.DataType
    owner: str


# The 29 wire keys in wire order, with their typed column, type and owner.
FIELDS: tuple[Field, ...] = (
    Field("IdDrone", "drone_id", T.LongType(), "drone"),
    Field("NiveauBatterie", "battery", T.IntegerType(), "drone"),
    Field("DroneAltitude", "altitude", T.IntegerType(), "drone"),
    Field("Speed", "speed", T.IntegerType(), "drone"),
    Field("DiscSpace", "disk_free", T.IntegerType(), "drone"),
    Field("RegistrationState", "registration_state", T.StringType(), "both"),
    Field("Temperature", "temperature", T.IntegerType(), "drone"),
    Field("ViolationTime", "event_time", T.TimestampType(), "both"),
    Field("Identifiable", "identifiable", T.BooleanType(), "drone"),
    Field("PlateID", "plate_id", T.StringType(), "both"),
    Field("ViolationCode", "violation_code", T.IntegerType(), "both"),
    Field("SummonsNumber", "summons_number", T.StringType(), "both"),
    Field("Latitude", "latitude", T.DoubleType(), "drone"),
    Field("Longitude", "longitude", T.DoubleType(), "drone"),
    Field("PlateType", "plate_type", T.StringType(), "ticket"),
    Field("IssueDate", "issue_date_text", T.StringType(), "ticket"),
    Field("ViolationLocation", "violation_location", T.StringType(), "ticket"),
    Field("VehicleBodyType", "vehicle_body_type", T.StringType(), "ticket"),
    Field("VehicleMake", "vehicle_make", T.StringType(), "ticket"),
    Field("IssuingAgency", "issuing_agency", T.StringType(), "ticket"),
    Field("StreetCode1", "street_code1", T.StringType(), "ticket"),
    Field("StreetCode2", "street_code2", T.StringType(), "ticket"),
    Field("StreetCode3", "street_code3", T.StringType(), "ticket"),
    Field("VehicleExpirationDate", "vehicle_expiration_text", T.StringType(), "ticket"),
    Field("ViolationPrecinct", "violation_precinct", T.StringType(), "ticket"),
    Field("IssuerPrecinct", "issuer_precinct", T.StringType(), "ticket"),
    Field("IssuerCode", "issuer_code", T.StringType(), "ticket"),
    Field("IssuerCommand", "issuer_command", T.StringType(), "ticket"),
    Field("IssuerSquad", "issuer_squad", T.StringType(), "ticket"),
)

WIRE_KEYS: tuple[str, ...] = tuple(f.wire for f in FIELDS)
DRONE_KEYS: tuple[str, ...] = tuple(f.wire for f in FIELDS if f.owner == "drone")
TICKET_KEYS: tuple[str, ...] = tuple(f.wire for f in FIELDS if f.owner == "ticket")

# Padding both producers write into keys that do not apply to the message's kind.
PADDING = "-1"

# Stream partition keys, one constant per producer.
TICKET_STREAM_KEY = "feed-tickets"
TELEMETRY_STREAM_KEY = "feed-drones"

# The wire layer: every key read as a string.
WIRE_SCHEMA = T.StructType([T.StructField(k, T.StringType()) for k in WIRE_KEYS])

# Typed columns in table order. ``ViolationTime`` splits in two: epoch milliseconds in
# telemetry (``event_time``) and opaque clock text in tickets (``violation_time_text``).
TYPED_COLUMNS: tuple[tuple[str, T.DataType], ...] = (
    ("kind", T.StringType()),
    ("drone_id", T.LongType()),
    ("battery", T.IntegerType()),
    ("altitude", T.IntegerType()),
    ("speed", T.IntegerType()),
    ("disk_free", T.IntegerType()),
    ("registration_state", T.StringType()),
    ("temperature", T.IntegerType()),
    ("event_time", T.TimestampType()),
    ("violation_time_text", T.StringType()),
    ("identifiable", T.BooleanType()),
    ("plate_id", T.StringType()),
    ("violation_code", T.IntegerType()),
    ("summons_number", T.StringType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("plate_type", T.StringType()),
    ("issue_date_text", T.StringType()),
    ("violation_location", T.StringType()),
    ("vehicle_body_type", T.StringType()),
    ("vehicle_make", T.StringType()),
    ("issuing_agency", T.StringType()),
    ("street_code1", T.StringType()),
    ("street_code2", T.StringType()),
    ("street_code3", T.StringType()),
    ("vehicle_expiration_text", T.StringType()),
    ("violation_precinct", T.StringType()),
    ("issuer_precinct", T.StringType()),
    ("issuer_code", T.StringType()),
    ("issuer_command", T.StringType()),
    ("issuer_squad", T.StringType()),
)
TYPED_NAMES: tuple[str, ...] = tuple(name for name, _ in TYPED_COLUMNS)

# Ticket CSV cells by zero-based position, for the 20 cells a ticket uses. ``IssueDate``
# is configurable (see ``operators.tickets.ticket_project``).
TICKET_CELL_OF_KEY: dict[str, int] = {
    "SummonsNumber": 0,
    "PlateID": 1,
    "RegistrationState": 2,
    "PlateType": 3,
    "ViolationCode": 5,
    "VehicleBodyType": 6,
    "VehicleMake": 7,
    "IssuingAgency": 8,
    "StreetCode1": 9,
    "StreetCode2": 10,
    "StreetCode3": 11,
    "VehicleExpirationDate": 12,
    "ViolationLocation": 13,
    "ViolationPrecinct": 14,
    "IssuerPrecinct": 15,
    "IssuerCode": 16,
    "IssuerCommand": 17,
    "IssuerSquad": 18,
    "ViolationTime": 19,
}
TICKET_CELLS = 20
HEADER_FIRST_CELL = "Summons Number"

# Telemetry message values by wire key, from the columns of a drone reading.
READING_COLUMN_OF_KEY: dict[str, str] = {
    "IdDrone": "drone_id",
    "NiveauBatterie": "battery",
    "DroneAltitude": "altitude",
    "Speed": "speed",
    "DiscSpace": "disk_free",
    "RegistrationState": "registration_state",
    "Temperature": "temperature",
    "ViolationTime": "event_time_ms",
    "Identifiable": "identifiable",
    "PlateID": "plate_id",
    "ViolationCode": "violation_code",
    "SummonsNumber": "summons_number",
    "Latitude": "latitude",
    "Longitude": "longitude",
}

READING_COLUMNS: tuple[str, ...] = (
    "drone_id",
    "flight_id",
    "event_time_ms",
    "battery",
    "altitude",
    "speed",
    "disk_free",
    "temperature",
    "latitude",
    "longitude",
    "registration_state",
    "plate_id",
    "violation_code",
    "summons_number",
    "identifiable",
)
