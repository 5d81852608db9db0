"""Column names and constants shared by all jobs."""

# Maps the field names used in station files and messages to column names.
SOURCE_FIELDS = {
    "S_No": "s_no",
    "Timestamp": "obs_time",
    "Location": "station",
    "Temperature_C": "temperature_c",
    "Apparent_Temperature_C": "apparent_temperature_c",
    "Humidity": "humidity",
    "Wind_speed_kmph": "wind_speed_kmph",
    "Wind_bearing_degrees": "wind_bearing_degrees",
    "Visibility_km": "visibility_km",
    "Pressure_millibars": "pressure_millibars",
    "Weather_conditions": "weather_conditions",
}
OBSERVATION_COLUMNS = tuple(SOURCE_FIELDS.values())

MEASUREMENT_COLUMNS = (
    "temperature_c",
    "apparent_temperature_c",
    "humidity",
    "wind_speed_kmph",
    "wind_bearing_degrees",
    "visibility_km",
    "pressure_millibars",
)
READING_VALUE_COLUMNS = (*MEASUREMENT_COLUMNS, "weather_conditions")

# Maps each value column of an hourly series to its source column in the readings.
SERIES_SOURCE_COLUMNS = {
    "temperature": "temperature_c",
    "humidity": "humidity",
    "wind_speed": "wind_speed_kmph",
    "wind_bearing": "wind_bearing_degrees",
    "visibility": "visibility_km",
    "pressure": "pressure_millibars",
    "weather": "weather_conditions",
}
SERIES_VALUE_COLUMNS = tuple(SERIES_SOURCE_COLUMNS)
FEATURES = tuple(
    name
    for name, source in SERIES_SOURCE_COLUMNS.items()
    if source in MEASUREMENT_COLUMNS
)
SCALED_FEATURES = tuple(f"z_{name}" for name in FEATURES)

# A failed sensor reports 0 for these features.
ZERO_AS_MISSING_COLUMNS = ("humidity", "pressure")

# Recognized weather labels. For any other value, the rain status is unknown.
RAIN_LABEL = "rain"
DRY_LABELS = ("snow", "clear", "no_rain")

HORIZON_HOURS = 4
SPLITS = ("train", "val", "test")
TRAIN_AND_VAL = "train_val"
TRAIN_FRACTION = 0.7
VAL_FRACTION = 0.1
SEED = 1234
