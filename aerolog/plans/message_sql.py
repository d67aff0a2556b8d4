"""SQL (DuckDB dialect) stating the wire and typed layers of a ``messages`` relation.

The common table expressions below expect a ``messages`` relation with a ``json``
column and key columns; ``{keys}`` stands for those key columns. They are the
statements of expected results the tests compare the Spark jobs with.
"""

# Wire values: the 29 keys of each message, as strings; NULL in all for invalid JSON.
WIRE_CTES = r""", wire AS (
  SELECT {keys}, json,
         CASE WHEN json_valid(json) THEN json_extract_string(json, '$.IdDrone') END AS IdDrone,
         CASE WHEN json_valid(json) THEN json_extract_string(json, '$.NiveauBatterie') END AS NiveauBatterie,
         CASE WHEN json_valid(json) THEN json_extract_string(json, '$.DroneAltitude') END AS DroneAltitude,
         CASE WHEN json_valid(json) THEN json_extract_string(json, '$.Speed') END AS Speed,
         CASE WHEN json_valid(json) THEN json_extract_string(json, '$.DiscSpace') END AS DiscSpace,
         CASE WHEN json_valid(json) THEN json_extract_string(json, '$.RegistrationState') END AS RegistrationState,
         CASE WHEN json_valid(json) THEN json_extract_string(json, '$.Temperature') END AS Temperature,
         CASE WHEN json_valid(json) THEN json_extract_string(json, '$.ViolationTime') END AS ViolationTime,
         CASE WHEN json_valid(json) THEN json_extract_string(json, '$.Identifiable') END AS Identifiable,
         CASE WHEN json_valid(json) THEN json_extract_string(json, '$.PlateID') END AS PlateID,
         CASE WHEN json_valid(json) THEN json_extract_string(json, '$.ViolationCode') END AS ViolationCode,
         CASE WHEN json_valid(json) THEN json_extract_string(json, '$.SummonsNumber') END AS SummonsNumber,
         CASE WHEN json_valid(json) THEN json_extract_string(json, '$.Latitude') END AS Latitude,
         CASE WHEN json_valid(json) THEN json_extract_string(json, '$.Longitude') END AS Longitude,
         CASE WHEN json_valid(json) THEN json_extract_string(json, '$.PlateType') END AS PlateType,
         CASE WHEN json_valid(json) THEN json_extract_string(json, '$.IssueDate') END AS IssueDate,
         CASE WHEN json_valid(json) THEN json_extract_string(json, '$.ViolationLocation') END AS ViolationLocation,
         CASE WHEN json_valid(json) THEN json_extract_string(json, '$.VehicleBodyType') END AS VehicleBodyType,
         CASE WHEN json_valid(json) THEN json_extract_string(json, '$.VehicleMake') END AS VehicleMake,
         CASE WHEN json_valid(json) THEN json_extract_string(json, '$.IssuingAgency') END AS IssuingAgency,
         CASE WHEN json_valid(json) THEN json_extract_string(json, '$.StreetCode1') END AS StreetCode1,
         CASE WHEN json_valid(json) THEN json_extract_string(json, '$.StreetCode2') END AS StreetCode2,
         CASE WHEN json_valid(json) THEN json_extract_string(json, '$.StreetCode3') END AS StreetCode3,
         CASE WHEN json_valid(json) THEN json_extract_string(json, '$.VehicleExpirationDate') END AS VehicleExpirationDate,
         CASE WHEN json_valid(json) THEN json_extract_string(json, '$.ViolationPrecinct') END AS ViolationPrecinct,
         CASE WHEN json_valid(json) THEN json_extract_string(json, '$.IssuerPrecinct') END AS IssuerPrecinct,
         CASE WHEN json_valid(json) THEN json_extract_string(json, '$.IssuerCode') END AS IssuerCode,
         CASE WHEN json_valid(json) THEN json_extract_string(json, '$.IssuerCommand') END AS IssuerCommand,
         CASE WHEN json_valid(json) THEN json_extract_string(json, '$.IssuerSquad') END AS IssuerSquad
  FROM messages
), ids AS (
  SELECT *,
         CASE WHEN regexp_matches(IdDrone, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(IdDrone) AS BIGINT) END AS id
  FROM wire
), kinds AS (
  SELECT *,
         CASE WHEN id = -1 THEN 'ticket' WHEN id IS NOT NULL THEN 'telemetry' END AS kind
  FROM ids
)
"""

# The typed layer of every message (after WIRE_CTES).
TYPED_CTE = r""", typed AS (
  SELECT {keys}, kind,
    CASE WHEN kind = 'telemetry' THEN id END AS drone_id,
    CASE WHEN kind = 'telemetry' AND regexp_matches(NiveauBatterie, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(NiveauBatterie) AS INTEGER) END AS battery,
    CASE WHEN kind = 'telemetry' AND regexp_matches(DroneAltitude, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(DroneAltitude) AS INTEGER) END AS altitude,
    CASE WHEN kind = 'telemetry' AND regexp_matches(Speed, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(Speed) AS INTEGER) END AS speed,
    CASE WHEN kind = 'telemetry' AND regexp_matches(DiscSpace, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(DiscSpace) AS INTEGER) END AS disk_free,
    CASE WHEN kind IS NOT NULL THEN RegistrationState END AS registration_state,
    CASE WHEN kind = 'telemetry' AND regexp_matches(Temperature, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(Temperature) AS INTEGER) END AS temperature,
    CASE WHEN kind = 'telemetry' AND regexp_matches(ViolationTime, '^\s*[+-]?[0-9]+\s*$')
              AND TRY_CAST(trim(ViolationTime) AS BIGINT) BETWEEN -62135596800000 AND 253402300799999
         THEN epoch_ms(TRY_CAST(trim(ViolationTime) AS BIGINT)) END AS event_time,
    CASE WHEN kind = 'ticket' THEN ViolationTime END AS violation_time_text,
    CASE WHEN kind = 'telemetry' THEN (CASE Identifiable WHEN 'true' THEN true WHEN 'false' THEN false END) END AS identifiable,
    CASE WHEN kind IS NOT NULL THEN PlateID END AS plate_id,
    CASE WHEN kind IS NOT NULL AND regexp_matches(ViolationCode, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(ViolationCode) AS INTEGER) END AS violation_code,
    CASE WHEN kind IS NOT NULL THEN SummonsNumber END AS summons_number,
    CASE WHEN kind = 'telemetry' THEN TRY_CAST(Latitude AS DOUBLE) END AS latitude,
    CASE WHEN kind = 'telemetry' THEN TRY_CAST(Longitude AS DOUBLE) END AS longitude,
    CASE WHEN kind = 'ticket' THEN PlateType END AS plate_type,
    CASE WHEN kind = 'ticket' THEN IssueDate END AS issue_date_text,
    CASE WHEN kind = 'ticket' THEN ViolationLocation END AS violation_location,
    CASE WHEN kind = 'ticket' THEN VehicleBodyType END AS vehicle_body_type,
    CASE WHEN kind = 'ticket' THEN VehicleMake END AS vehicle_make,
    CASE WHEN kind = 'ticket' THEN IssuingAgency END AS issuing_agency,
    CASE WHEN kind = 'ticket' THEN StreetCode1 END AS street_code1,
    CASE WHEN kind = 'ticket' THEN StreetCode2 END AS street_code2,
    CASE WHEN kind = 'ticket' THEN StreetCode3 END AS street_code3,
    CASE WHEN kind = 'ticket' THEN VehicleExpirationDate END AS vehicle_expiration_text,
    CASE WHEN kind = 'ticket' THEN ViolationPrecinct END AS violation_precinct,
    CASE WHEN kind = 'ticket' THEN IssuerPrecinct END AS issuer_precinct,
    CASE WHEN kind = 'ticket' THEN IssuerCode END AS issuer_code,
    CASE WHEN kind = 'ticket' THEN IssuerCommand END AS issuer_command,
    CASE WHEN kind = 'ticket' THEN IssuerSquad END AS issuer_squad
  FROM kinds
)
"""

