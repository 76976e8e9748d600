"""Merge standardised sources into one country-year-crop table and record data lineage."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldframe.domain import KEY_COLUMNS, MEASURES
from yieldframe.functions.numeric import all_not_null, count_true, percent
from yieldframe.operators.joins import lookup_join
from yieldframe.runtime import union_all

# The integrated table's columns in order, with the data type and description of each.
DATA_DICTIONARY = {
    "country": ("string", "Reporting area under its standard name"),
    "country_code": (
        "string",
        "Code from the indicators, else the rain gauges, else the water sites",
    ),
    "year": ("int", "Harvest year"),
    "crop": ("string", "Crop under its standard lower-case name"),
    "production": ("double", "Tonnes harvested"),
    "area": ("double", "Hectares harvested"),
    "yield": ("double", "Tonnes per hectare"),
    "temperature": ("double", "Mean over the year, in degrees Celsius"),
    "rainfall": ("double", "Total over the year, in mm"),
    "co2_emission": ("double", "CO2 concentration, in ppm"),
    "humidity": ("double", "Mean relative humidity, in percent"),
    "extreme_weather_events": ("int", "Number of such events in the year"),
    "global_temperature_anomaly": (
        "double",
        "The year's worldwide departure from the base period, in degrees",
    ),
    "population": ("double", "Residents"),
    "gdp_per_capita": ("double", "Economic output per resident"),
    "co2_emissions_per_capita": ("double", "Tonnes emitted per resident"),
    "agricultural_land_pct": ("double", "Farmland as a percentage of all land"),
    "usgs_soil_moisture": ("double", "Mean share of soil volume that is water"),
    "usgs_streamflow_index": ("double", "Mean streamflow over the water sites"),
    "base_data_source": ("string", "Where the row's key came from: FAO or Synthetic"),
    "synthetic_data_used": ("boolean", "Whether any measure is a modelled stand-in"),
    "data_sources_used": (
        "string",
        "Labels of the contributing sources, separated by |",
    ),
}
CONTEXT_COLUMNS = tuple(
    name
    for name, (dtype, _) in DATA_DICTIONARY.items()
    if dtype == "double" and name not in MEASURES
)


@dataclass(frozen=True)
class Sources:
    """Standardised input tables, each unique on its own key. All are optional."""

    production: DataFrame | None = None
    indicators: DataFrame | None = None
    anomalies: DataFrame | None = None
    rainfall: DataFrame | None = None
    hydrology: DataFrame | None = None
    fallback: DataFrame | None = None


def fill_from_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    flag_suffix: str | None = None,
) -> DataFrame:
    """Fill nulls and add missing columns from ``lookup``, joined on ``keys``. The row count is preserved.

    If ``flag_suffix`` is set, a ``<column>_<flag_suffix>`` flag records whether each lookup value was used.
    """
    columns = [name for name in lookup.columns if name not in keys]
    joined = lookup_join(
        df,
        lookup.withColumnsRenamed({name: f"_offered_{name}" for name in columns}),
        keys,
    )
    updates = {}
    for name in columns:
        existing = name if name in df.columns else F.lit(None)
        updates[name] = F.coalesce(existing, f"_offered_{name}")
        if flag_suffix:
            updates[f"{name}_{flag_suffix}"] = F.isnull(existing) & F.isnotnull(
                f"_offered_{name}"
            )
    return joined.withColumns(updates).drop(*(f"_offered_{name}" for name in columns))


def merge_sources(sources: Sources, within: Sequence[str] = ()) -> DataFrame:
    """Return the integrated columns plus ``<measure>_filled`` flags that mark synthetic values.

    Base rows come from the production export, or from the fallback panel if the export is missing or empty.
    Context sources only add columns, and the fallback panel then fills the measures that are still null. When
    ``within`` identifies separate deliveries, each always takes its base rows from its own export.
    """
    can_fall_back = sources.fallback is not None and not within
    use_production = sources.production is not None and not (
        can_fall_back and sources.production.isEmpty()
    )
    merged = sources.production if use_production else sources.fallback
    if merged is None:
        raise ValueError("Integration needs a production export or a fallback panel.")
    country_context = _merge_context_sources(
        [sources.indicators, sources.rainfall, sources.hydrology],
        [*within, "country", "year"],
    )
    for context in (country_context, sources.anomalies):
        if context is not None:
            merged = fill_from_lookup(
                merged,
                context,
                [name for name in (*within, *KEY_COLUMNS) if name in context.columns],
            )
    if use_production and sources.fallback is not None:
        merged = fill_from_lookup(merged, sources.fallback, KEY_COLUMNS, "filled")
    else:
        merged = merged.withColumns(
            {f"{name}_filled": F.lit(not use_production) for name in MEASURES}
        )

    flags = [f"{name}_filled" for name in MEASURES]
    missing_columns = {
        name: F.lit(None).cast(dtype)
        for name, (dtype, _) in DATA_DICTIONARY.items()
        if name not in merged.columns
    }
    lineage_columns = {
        "base_data_source": F.lit("FAO" if use_production else "Synthetic"),
        "synthetic_data_used": F.greatest(*flags),
    }
    labelled = merged.withColumns(missing_columns | lineage_columns).withColumn(
        "data_sources_used", _source_labels()
    )
    return labelled.select(*within, *DATA_DICTIONARY, *flags)


def _merge_context_sources(
    contexts: Sequence[DataFrame | None], keys: Sequence[str]
) -> DataFrame | None:
    """Merge sources on shared keys so the much larger base table is joined once. Earlier sources take precedence."""
    available = [context for context in contexts if context is not None]
    columns = [
        name
        for name in DATA_DICTIONARY
        if name not in keys and any(name in df.columns for df in available)
    ]
    if not columns:
        return None

    def align_schema(rank: int, context: DataFrame) -> DataFrame:
        values = (
            F.col(name) if name in context.columns else F.lit(None).alias(name)
            for name in columns
        )
        return context.select(*keys, F.lit(rank).alias("rank"), *values)

    first_non_nulls = (
        F.min_by(name, F.when(F.isnotnull(name), F.col("rank"))).alias(name)
        for name in columns
    )
    return (
        union_all(align_schema(*ranked) for ranked in enumerate(available))
        .groupBy(*keys)
        .agg(*first_non_nulls)
    )


def integrate(sources: Sources, within: Sequence[str] = ()) -> DataFrame:
    """Build the integrated table with the schema defined in ``DATA_DICTIONARY``.

    If the sources contain multiple deliveries, ``within`` lists the columns that identify each one.
    """
    return merge_sources(sources, within).select(*within, *DATA_DICTIONARY)


def summarise_fill_counts(merged: DataFrame) -> DataFrame:
    """Count sourced, filled and missing values per year, crop and measure in the output of ``merge_sources``."""
    status_structs = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(f"{name}_filled").alias("filled"),
            F.isnull(name).alias("missing"),
        )
        for name in MEASURES
    )
    is_filled = F.col("filled")
    is_missing = F.col("missing")
    return (
        merged.select("year", "crop", F.inline(F.array(*status_structs)))
        .groupBy("year", "crop", "column_name")
        .agg(
            F.count_if(~is_filled & ~is_missing).alias("sourced_rows"),
            F.count_if(is_filled & ~is_missing).alias("filled_rows"),
            F.count_if(is_missing).alias("missing_rows"),
            percent(F.count_if(is_filled & ~is_missing), F.count("*")).alias(
                "filled_pct"
            ),
        )
    )


def backfill(panel: DataFrame, rainfall: DataFrame, fallback: DataFrame) -> DataFrame:
    """Fill null measures from station rainfall, then from synthetic fallback data, and flag the filled rows.

    Only rows with a null measure are joined.
    """
    is_complete = all_not_null(MEASURES)
    default_flags = {
        "station_filled": F.lit(False),
        "fallback_filled": F.lit(0),
        "synthetic_data_used": F.col("synthetic_data_used").eqNullSafe(True),
    }
    filled = _fill_missing_values(panel.filter(~is_complete), rainfall, fallback)
    return filled.unionByName(panel.filter(is_complete).withColumns(default_flags))


def _fill_missing_values(
    panel: DataFrame, rainfall: DataFrame, fallback: DataFrame
) -> DataFrame:
    with_rainfall = fill_from_lookup(
        panel,
        rainfall.select("country", "year", "rainfall"),
        ["country", "year"],
        "measured",
    )
    fallback_count = count_true(F.col(f"{name}_filled") for name in MEASURES)
    return fill_from_lookup(with_rainfall, fallback, KEY_COLUMNS, "filled").select(
        *(name for name in panel.columns if name != "synthetic_data_used"),
        F.col("rainfall_measured").alias("station_filled"),
        fallback_count.alias("fallback_filled"),
        (F.col("synthetic_data_used").eqNullSafe(True) | (fallback_count > 0)).alias(
            "synthetic_data_used"
        ),
    )


def _source_labels() -> Column:
    source_conditions = {
        "FAO": F.col("base_data_source") == "FAO",
        "NASA": F.isnotnull("global_temperature_anomaly"),
        "NOAA/Synthetic": F.isnotnull("rainfall"),
        "Synthetic": F.col("synthetic_data_used"),
        "USGS": F.isnotnull("usgs_soil_moisture")
        | F.isnotnull("usgs_streamflow_index"),
        "WorldBank": F.isnotnull("population") | F.isnotnull("gdp_per_capita"),
    }
    return F.concat_ws(
        "|",
        *(F.when(condition, label) for label, condition in source_conditions.items()),
    )
