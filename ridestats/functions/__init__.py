"""Column expressions: text validation, day keys, numbers, names and ids."""

from ridestats.functions.text import (
    start_day_of_valid,
    start_hour_of_valid,
    seconds_of_valid,
    NUMBER_PATTERN,
    TRIP_TIME_PATTERN,
    WEATHER_DATE_PATTERN,
    iso_day,
    is_trip_time,
    is_weather_date,
    numeric,
    weather_day,
)
from ridestats.functions.identity import row_id, trip_landing_name, weather_landing_name

__all__ = [
    "NUMBER_PATTERN",
    "TRIP_TIME_PATTERN",
    "WEATHER_DATE_PATTERN",
    "iso_day",
    "is_trip_time",
    "is_weather_date",
    "numeric",
    "weather_day",
    "start_day_of_valid",
    "start_hour_of_valid",
    "seconds_of_valid",
    "row_id",
    "trip_landing_name",
    "weather_landing_name",
]
