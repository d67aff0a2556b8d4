"""The archive's hour addressing: ``yyyy/MM/dd/HH`` folders by UTC arrival hour."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An hour object: four numeric folders, then a file name with no further '/'.
HOUR_OBJECT_PATTERN = r"^[0-9]{4}/[0-9]{2}/[0-9]{2}/[0-9]{2}/[^/]+$"
HOUR_LENGTH = len("yyyy/MM/dd/HH")


def is_hour_object(path: Column) -> Column:
    """True for paths of the form ``yyyy/MM/dd/HH/<name>``; failed deliveries and
    deeper or shallower paths are not hour objects."""
    return path.rlike(HOUR_OBJECT_PATTERN)


def hour_of_path(path: Column) -> Column:
    """The ``yyyy/MM/dd/HH`` folder an hour object lies in."""
    return F.substring(path, 1, HOUR_LENGTH)


def archive_hour_key(ts: Column) -> Column:
    """``yyyy/MM/dd/HH`` of a timestamp in UTC, whatever the session time zone."""
    seconds = F.unix_seconds(ts)
    day = F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))
    hour = F.floor(F.pmod(seconds, F.lit(86400)) / 3600).cast("int")
    return F.concat(F.date_format(day, "yyyy/MM/dd"), F.lit("/"),
                    F.lpad(hour.cast("string"), 2, "0"))


def archive_day_and_hour(ts: Column) -> tuple[Column, Column]:
    """The UTC date and hour of day of a timestamp, the two parts of an hour key."""
    seconds = F.unix_seconds(ts)
    day = F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))
    hour = F.floor(F.pmod(seconds, F.lit(86400)) / 3600).cast("int")
    return day, hour
