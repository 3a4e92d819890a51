"""Fixed-width weather observation lines.

Positions are 1-based: 1-6 USAF, 7-11 WBAN, 12-19 date YYYYMMDD, 20-23 time HHMM (UTC),
24 source flag, 25-30 latitude, 31-37 longitude, 38-42 elevation, 43-47 air temperature,
48 its quality, 49-53 dew point, 54 its quality, 55-59 sea-level pressure, 60 quality,
61-63 wind direction, 64 quality, 65-68 wind speed, 69 quality, 70- remarks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# (name, first position, width) of the numeric fields in positions 1-69.
NUMERIC_FIELDS = [
    ("usaf", 1, 6),
    ("wban", 7, 5),
    ("date", 12, 8),
    ("time", 20, 4),
    ("lat", 25, 6),
    ("lon", 31, 7),
    ("elev", 38, 5),
    ("temp", 43, 5),
    ("dew", 49, 5),
    ("pressure", 55, 5),
    ("wind_dir", 61, 3),
    ("wind_speed", 65, 4),
]
MIN_LENGTH = 69
# Quality codes of readings that passed checks; 2, 3, 6 and 7 mean suspect or erroneous.
PASSED_QUALITY = ["0", "1", "4", "5", "9"]
SUSPECT_QUALITY = ["2", "3", "6", "7"]
MISSING_TEMP = 9999

_INT = r"^[+-]?[0-9]+$"


def field(line: Column, start: int, width: int) -> Column:
    return F.substring(line, start, width)


def int_field(line: Column, start: int, width: int) -> Column:
    """The field as an integer, null unless it is an optionally signed integer."""
    raw = field(line, start, width)
    return F.when(raw.rlike(_INT), raw.try_cast("int"))


def observed_at(line: Column) -> Column:
    """UTC observation time from the date and time fields; null when not a calendar time."""
    date = field(line, 12, 8)
    time = field(line, 20, 4)
    ok = date.rlike(r"^[0-9]{8}$") & time.rlike(r"^[0-9]{4}$")
    ts = F.try_make_timestamp_ntz(
        F.substring(date, 1, 4).cast("int"),
        F.substring(date, 5, 2).cast("int"),
        F.substring(date, 7, 2).cast("int"),
        F.substring(time, 1, 2).cast("int"),
        F.substring(time, 3, 2).cast("int"),
        F.lit(0).cast("decimal(16,6)"),
    )
    return F.when(ok, ts)


def is_well_formed(line: Column) -> Column:
    """At least 69 characters, every numeric field an integer, and a real calendar time."""
    cond = F.length(line) >= MIN_LENGTH
    for _, start, width in NUMERIC_FIELDS:
        cond = cond & field(line, start, width).rlike(_INT)
    return F.coalesce(cond & observed_at(line).isNotNull(), F.lit(False))


def _scaled(value: Column, missing: int | None, divisor: float | None) -> Column:
    v = value if missing is None else F.when(value != missing, value)
    return v.cast("double") / divisor if divisor else v


def parse_observation(line: Column) -> Column:
    """struct of the typed observation fields (meaningful for well-formed lines)."""
    ts = observed_at(line)
    remarks = F.substring(line, 70, 1 << 30)
    return F.struct(
        F.concat(field(line, 1, 6), F.lit("-"), field(line, 7, 5)).alias("station_id"),
        ts.alias("observed_at"),
        _scaled(int_field(line, 25, 6), None, 1000.0).alias("latitude"),
        _scaled(int_field(line, 31, 7), None, 1000.0).alias("longitude"),
        int_field(line, 38, 5).cast("double").alias("elevation_m"),
        _scaled(int_field(line, 43, 5), MISSING_TEMP, 10.0).alias("air_temp_c"),
        field(line, 48, 1).alias("air_temp_quality"),
        _scaled(int_field(line, 49, 5), MISSING_TEMP, 10.0).alias("dew_point_c"),
        field(line, 54, 1).alias("dew_point_quality"),
        _scaled(int_field(line, 55, 5), 99999, 10.0).alias("pressure_hpa"),
        _scaled(int_field(line, 61, 3), 999, None).alias("wind_dir_deg"),
        _scaled(int_field(line, 65, 4), 9999, 10.0).alias("wind_speed_ms"),
        F.when(remarks != "", remarks).alias("remarks"),
        F.year(ts).alias("year"),
    )


def counting_reading(line: Column) -> Column:
    """Reading rule of the raw-line jobs: line of at least 69 characters, year and
    temperature fields integers, temperature not missing, quality code passed."""
    temp = int_field(line, 43, 5)
    return F.coalesce(
        (F.length(line) >= MIN_LENGTH)
        & field(line, 12, 4).rlike(_INT)
        & temp.isNotNull()
        & (temp != MISSING_TEMP)
        & field(line, 48, 1).isin(*PASSED_QUALITY),
        F.lit(False),
    )
