"""Column names of the landed trip and weather rows."""

# The 15 trip columns of a trip CSV, in file order.
TRIP_FIELDS = [
    "tripduration",
    "starttime",
    "stoptime",
    "start_station_id",
    "start_station_name",
    "start_station_latitude",
    "start_station_longitude",
    "end_station_id",
    "end_station_name",
    "end_station_latitude",
    "end_station_longitude",
    "bikeid",
    "usertype",
    "birth_year",
    "gender",
]

# Landed trip rows: the landed file, the 0-based ordinal, then the trip columns.
TRIP_COLUMNS = ["source_file", "_c0", *TRIP_FIELDS]

# The reading fields of a daily weather record, in file order.
WEATHER_FIELDS = ["tavg", "tmin", "tmax", "prcp", "snow", "wdir", "wspd", "wpgt", "pres", "tsun"]

# Landed weather rows.

# A landed row is identified by its file and its ordinal within the file.
ROW_KEY = ["source_file", "_c0"]
