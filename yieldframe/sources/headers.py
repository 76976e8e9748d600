"""Header aliases that map each source's columns to the standard schema."""

from yieldframe.domain import MONTHS

_STATION_KEYS = {
    "country": ("country",),
    "country_code": ("country_code", "iso3"),
    "year": ("year",),
}

# Accepted normalised headers for each source and standard column, in priority order. A trailing "*" matches
# any suffix. A header mapped to the country column cannot also match a later column.
HEADER_ALIASES = {
    "fao": {
        "country": ("country", "area", "area_name"),
        "crop": ("crop", "item", "item_name"),
        "year": ("year",),
        "element": ("element", "measure"),
        "value": ("value",),
        "production": ("production", "production_quantity"),
        "area": ("area_harvested", "harvested_area", "area"),
        "yield": ("yield*",),
    },
    "world_bank": {
        "country": ("country",),
        "country_code": ("country_code", "countryiso3code"),
        "year": ("year",),
    },
    "noaa": {
        **_STATION_KEYS,
        "rainfall": ("rainfall", "precipitation", "precipitation_mm"),
        **{month: (month,) for month in MONTHS},
    },
    "usgs": {
        **_STATION_KEYS,
        "usgs_soil_moisture": ("soil_moisture", "usgs_soil_moisture"),
        "usgs_streamflow_index": (
            "streamflow_index",
            "streamflow",
            "usgs_streamflow_index",
        ),
    },
}
