"""Column names, thresholds and defaults shared by all jobs."""

from datetime import date

PARTICULATES = ("pm10", "pm25")
POLLUTANTS = ("pm10", "pm25", "no2", "o3", "so2", "co", "bc")
GOVERNMENT = "government"

# Daily tables have one row per city and date, so a city's row count is bounded by the date range.
# This makes it safe to partition windows and model fits by city on daily tables.
CITY_DAY = ["city", "date"]
POLLUTION_MEASURES = (
    "pm10_mean",
    "pm25_mean",
    "pm10_max",
    "pm25_max",
    "pm10_min",
    "pm25_min",
)
WEATHER_MEASURES = ("tavg", "prcp", "wdir", "wspd", "wpgt", "pres")
MEASURES = POLLUTION_MEASURES + WEATHER_MEASURES
MEASURES_BY_KIND = {"pollution": POLLUTION_MEASURES, "weather": WEATHER_MEASURES}

# Thresholds in µg/m³. Danger and band thresholds apply only when a daily mean is strictly greater.
DANGER_THRESHOLDS = {"pm10_mean": 40, "pm25_mean": 30}
BAND_THRESHOLDS = {"pm10_mean": (50, 75, 100), "pm25_mean": (35, 53, 70)}
BAND_NAMES = ("low", "moderate", "high", "very_high")
SPIKE_THRESHOLD = 500.0

# Search radii around a city centre, for readings and for stations.
READING_RADIUS_KM = 5.0
STATION_RADIUS_KM = 10.0

LOOKBACK_DAYS = 30
CHUNK_DAYS = 30
FORECAST_DAYS = 2

# Jobs never read the system clock, so runs are reproducible. Scheduled runs pass explicit dates.
DEFAULT_AS_OF = date(2025, 1, 30)
HISTORY_START = date(2023, 2, 1)
