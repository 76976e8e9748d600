"""Domain constants for the crop panel: key columns, measures and physically valid ranges."""

ROW_ID = "row_id"
KEY_COLUMNS = ("country", "crop", "year")
OUTPUT_SORT_COLUMNS = ("year", "country", "crop")

TARGET = "yield"
CLIMATE_COLUMNS = ("temperature", "rainfall", "co2_emission", "humidity")
MEASURES = (*CLIMATE_COLUMNS, TARGET, "area", "production", "extreme_weather_events")
INPUTS = tuple(name for name in MEASURES if name != TARGET)
NUMERIC_COLUMNS = ("year", *MEASURES)
DATA_COLUMNS = (*KEY_COLUMNS, *MEASURES, "synthetic_data_used", "data_source")

STAPLE_CROPS = ("maize", "rice", "soybean", "wheat")
MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)
REPORTING_YEARS = (2000, 2025)
SEED = 42

# Inclusive (min, max) bounds for each measure; None means unbounded.
VALID_RANGES = {
    "temperature": (-50, 60),
    "rainfall": (0, 10_000),
    "co2_emission": (280, 600),
    "humidity": (0, 100),
    "yield": (0, None),
    "area": (0, None),
    "production": (0, None),
    "extreme_weather_events": (0, None),
}

# Map country and crop aliases to their canonical names.
COUNTRY_ALIASES = {
    "United States": "USA",
    "United States of America": "USA",
    "Russian Federation": "Russia",
}
CROP_ALIASES = {"rice, paddy": "rice", "corn": "maize", "soybeans": "soybean"}
