"""Column names and table schemas shared by all jobs."""

WEATHER_VALUE_COLUMNS = (
    "temperature",
    "humidity",
    "pressure",
    "wind_speed",
    "wind_direction",
    "precipitation",
    "cloud_cover",
)
WEATHER_VALUES_DDL = ", ".join(f"{name} double" for name in WEATHER_VALUE_COLUMNS)

READING_VALUE_COLUMNS = ("datetime_utc", "datetime_local", "pm25")
READING_COLUMNS = ("sensor_id", *READING_VALUE_COLUMNS)
WEATHER_COLUMNS = ("location_id", "datetime_local", *WEATHER_VALUE_COLUMNS)

HOUR_KEY = ("sensor_id", "datetime_local")
HOUR_COLUMNS = (*HOUR_KEY, *WEATHER_VALUE_COLUMNS, "datetime_utc", "pm25")

# Input table schemas. `timestamp` is an instant; `timestamp_ntz` is a station's local time.
TABLE_SCHEMAS = {
    "stations": "location_id bigint, station_name string, latitude double, longitude double",
    "sensors": "sensor_id bigint, location_id bigint, parameter_name string",
    "places": "place_id bigint, place_name string, latitude double, longitude double",
    "measurement_pages": (
        "page_id bigint, sensor_id bigint, datetime_from timestamp, datetime_to timestamp, "
        "fetched_at timestamp, page_no int, http_status int, payload string"
    ),
    "weather_documents": (
        "document_id bigint, location_id bigint, start_date date, end_date date, "
        "fetched_at timestamp, http_status int, payload string"
    ),
    "reading_files": "file_id bigint, sensor_id bigint, file_name string, csv_text string",
    "weather_files": "file_id bigint, location_id bigint, file_name string, csv_text string",
    "pm25_readings": (
        "sensor_id bigint, chunk string, datetime_utc string, datetime_local string, "
        "pm25 double, received_at timestamp"
    ),
    "weather_hours": (
        f"location_id bigint, chunk string, datetime_local string, {WEATHER_VALUES_DDL}"
    ),
    "sensor_hours": (
        "record_id bigint, sensor_id bigint, load_no int, datetime_local timestamp_ntz, "
        f"{WEATHER_VALUES_DDL}, datetime_utc timestamp, pm25 double"
    ),
    "issued_forecasts": (
        "forecast_id bigint, sensor_id bigint, model_version int, datetime_local timestamp_ntz, "
        "predicted array<double>"
    ),
}
