"""Standardise long- or wide-format crop production exports to one row per country, year and crop."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldframe.domain import KEY_COLUMNS, STAPLE_CROPS
from yieldframe.functions import text
from yieldframe.operators.columns import with_columns_no_pushdown
from yieldframe.sources import landed
from yieldframe.sources.headers import HEADER_ALIASES
from yieldframe.sources.tables import CROP_EXPORT, conform, quoted_col, resolve_columns

PRODUCTION_MEASURES = ("production", "area", "yield")


def standardise_export(
    export_df: DataFrame, crops: Sequence[str] = STAPLE_CROPS
) -> DataFrame:
    """Standardise one export table, treating it as long format if it has element and value columns, otherwise wide."""
    column_mapping = resolve_columns(export_df.columns, CROP_EXPORT)
    keys = [column_mapping[name] for name in KEY_COLUMNS]
    elements = [name for name in export_df.columns if name not in keys]
    if elements and not {"element", "value"} <= column_mapping.keys():
        values = [quoted_col(name).cast("string").alias(name) for name in elements]
        export_df = export_df.unpivot(
            [quoted_col(name) for name in keys], values, "element", "value"
        )
    return _aggregate_by_key(conform(export_df, CROP_EXPORT), crops)


def read_production_files(
    files_df: DataFrame, crops: Sequence[str] = STAPLE_CROPS
) -> landed.IngestionResult:
    """Standardise each export file independently, detecting its layout and headers."""
    parsed_df = landed.with_column_positions(
        landed.parse_files(files_df), HEADER_ALIASES["fao"]
    )
    lines_df, rejected_df = landed.explode_data_lines(
        parsed_df.withColumn("elements", landed.unmapped_headers(KEY_COLUMNS)),
        landed.missing_column_checks(*KEY_COLUMNS),
    )

    def build_measurement(element: Column, value: Column) -> Column:
        return F.struct(element.alias("element"), value.alias("value"))

    is_long_format = F.isnotnull("element_at") & F.isnotnull("value_at")
    measurements = F.when(
        is_long_format,
        F.array(build_measurement(landed.cell("element"), landed.cell("value"))),
    ).otherwise(F.zip_with("elements", "cells", build_measurement))
    export_df = lines_df.select(
        "file_id",
        *(landed.cell(name).alias(name) for name in KEY_COLUMNS),
        F.inline(measurements)
    )
    typed_df = export_df.withColumns(
        {"year": text.whole_number(F.col("year")), "value": text.number(F.col("value"))}
    )
    return landed.IngestionResult(
        _aggregate_by_key(typed_df, crops, within=["file_id"]), rejected_df
    )


def _aggregate_by_key(
    export_df: DataFrame, crops: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Sum production and area per key. Yield is the mean reported yield, falling back to production / area.

    An empty ``crops`` list disables the crop filter.
    """
    standardised_df = with_columns_no_pushdown(
        export_df, {"crop": text.standard_crop(F.col("crop"))}
    )
    filtered_df = (
        standardised_df.filter(F.col("crop").isin(*crops)) if crops else standardised_df
    )
    measurements_df = with_columns_no_pushdown(
        filtered_df.withColumn("element", text.name_key(F.col("element"))),
        {
            "country": text.standard_country(F.col("country")),
            "year": F.col("year"),
            "measure": _element_to_measure(F.col("element")),
        },
    )
    production, area, reported_yield = (
        F.when(F.col("measure") == name, F.col("value")) for name in PRODUCTION_MEASURES
    )
    return (
        measurements_df.dropna(subset=list(KEY_COLUMNS))
        .groupBy(*within, "country", "year", "crop")
        .agg(
            F.sum(production).alias("production"),
            F.sum(area).alias("area"),
            F.avg(reported_yield).alias("yield"),
        )
        .withColumn("yield", F.coalesce("yield", F.try_divide("production", "area")))
    )


def _element_to_measure(element_key: Column) -> Column:
    """Map an element to its measure name, or to null if no job uses it."""

    def matches(alias: str) -> Column:
        return (
            element_key.startswith(alias[:-1])
            if alias.endswith("*")
            else element_key == alias
        )

    return F.coalesce(
        *(
            F.when(matches(alias), name)
            for name in PRODUCTION_MEASURES
            for alias in HEADER_ALIASES["fao"][name]
        )
    )
