"""Country and crop profile lookups, with typical values as defaults for unmatched keys."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldframe.operators.joins import lookup_join

DEFAULT_COUNTRY = {
    "base_temp": 19.5,
    "base_rain": 980,
    "base_humidity": 68,
    "area_scale": 0.95,
    "adaptation": 0.45,
}
DEFAULT_CROP = {
    "optimal_temp": 21,
    "optimal_rain": 800,
    "base_yield": 3.8,
    "base_area": 340_000,
    "heat_sensitivity": 0.075,
}


def with_profile(
    df: DataFrame, profiles: DataFrame, key: str, defaults: Mapping[str, float]
) -> DataFrame:
    """Join profile attributes on ``key``, fill nulls from ``defaults`` and flag matches in ``<key>_known``."""
    known_col = f"{key}_known"
    joined = lookup_join(
        df, profiles.select(key, F.lit(True).alias(known_col), *defaults), [key]
    )
    return joined.fillna({known_col: False, **defaults})
