"""Column names and text patterns of the observation archive."""

# The twelve hourly measures a run keeps, in the order they appear in an observation file.
MEASURES = [
    "HourlyAltimeterSetting",
    "HourlyDewPointTemperature",
    "HourlyDryBulbTemperature",
    "HourlyPrecipitation",
    "HourlyPressureChange",
    "HourlyRelativeHumidity",
    "HourlyStationPressure",
    "HourlyVisibility",
    "HourlyWetBulbTemperature",
    "HourlyWindDirection",
    "HourlyWindGustSpeed",
    "HourlyWindSpeed",
]

# Daily sun times, written as HHMM numbers on the daily summary rows.
SUN_COLUMNS = ["Sunrise", "Sunset"]

# The fourteen value columns: the measures plus the sun times.
VALUE_COLUMNS = MEASURES + SUN_COLUMNS

# Names a run reads from a file when its header has them.
USABLE_COLUMNS = ["STATION", "DATE"] + VALUE_COLUMNS

# Measures that are totals or peaks rather than levels; the documented behaviour never
# interpolates them.
NOT_INTERPOLATED = ["HourlyPrecipitation", "HourlyWindGustSpeed"]

# A plain decimal number: optional sign, digits with an optional fraction, or a bare fraction.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# File name conventions: version 1 is 5 to 10 digits, version 2 is LCD_<station>_<year>.
V1_NAME_PATTERN = r"^[0-9]{5,10}\.csv$"
V2_NAME_PATTERN = r"^LCD_[^_]+_[0-9]{4}\.csv$"

# Observation time as written in the DATE column.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$"


def short_name(measure: str) -> str:
    """Output name of a measure: the name without its 'Hourly' prefix."""
    return measure[len("Hourly"):] if measure.startswith("Hourly") else measure
