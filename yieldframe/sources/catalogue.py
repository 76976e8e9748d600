"""Definitions of the five source types and the rules for selecting an input file for each."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldframe.runtime import create_small_df, store
from yieldframe.sources.landed import read_folder


@dataclass(frozen=True)
class Source:
    """A source type, with its accepted file names in priority order and the status reported if none is found."""

    description: str
    file_names: tuple[str, ...]
    missing_status: str
    cache_name: str | None = None


LOCAL_FILE = "local_file"
CACHE = "cache"
DEFAULT_DROP_ID = 1

SOURCES = {
    "fao": Source(
        "Production, harvested area and yield per country, year and crop",
        ("fao_crop_data.csv", "faostat_crop_production.csv", "fao_production.csv"),
        "missing_local_export",
    ),
    "world_bank": Source(
        "Population, income, emissions and farmland per country and year",
        ("world_bank_context.csv", "world_bank_indicators.csv"),
        "unavailable",
        "world_bank_context.csv",
    ),
    "nasa": Source(
        "Global temperature anomaly per year",
        ("nasa_gistemp.csv", "nasa_temperature.csv"),
        "unavailable",
        "nasa_temperature.csv",
    ),
    "noaa": Source(
        "Rain-gauge totals per country and year",
        (
            "noaa_precipitation.csv",
            "ghcnm_precipitation.csv",
            "country_year_precipitation.csv",
        ),
        "missing_local_export",
    ),
    "usgs": Source(
        "Soil moisture and streamflow per country and year",
        ("usgs_environmental_data.csv", "usgs_water_data.csv"),
        "optional_missing",
    ),
}


def select_source_files(files_df: DataFrame) -> DataFrame:
    """Select the highest-priority file, if any, for each drop and source, preferring ``raw`` over ``cache``.

    Ties between files with the same name are broken by the highest ``file_id``. File bodies are not read.
    """

    def select_file(key: str, source: Source) -> Column:
        paths = [f"raw/{name}" for name in source.file_names]
        if source.cache_name:
            paths.append(f"cache/{source.cache_name}")
        path_rank = F.array_position(
            F.lit(paths), F.concat_ws("/", "folder", "file_name")
        )
        sort_key = F.when(
            (F.col("source_key") == key) & (path_rank > 0),
            F.struct(-path_rank, "file_id"),
        )
        best = F.max_by(F.struct("folder", "file_id", "file_name"), sort_key)
        status = (
            F.when(best.isNull(), source.missing_status)
            .when(best.folder == "raw", LOCAL_FILE)
            .otherwise(CACHE)
        )
        return F.struct(F.lit(key), status, best.file_id, best.file_name)

    return (
        files_df.groupBy("drop_id")
        .agg(
            F.array(*(select_file(*source) for source in SOURCES.items())).alias(
                "choices"
            )
        )
        .select("drop_id", F.inline("choices"))
        .toDF("drop_id", "source_key", "status", "file_id", "file_name")
    )


def read_drop(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the source files under ``raw/`` and ``cache/`` as the landed files of a single drop."""
    source_keys = {
        name: key for key, source in SOURCES.items() for name in source.file_names
    }
    source_lookup = F.map_from_arrays(
        F.lit(list(source_keys)), F.lit(list(source_keys.values()))
    )
    parent, name = (F.split_part("path", F.lit("/"), F.lit(part)) for part in (-2, -1))
    source_key = F.try_element_at(source_lookup, name)
    metadata = {
        "drop_id": F.lit(DEFAULT_DROP_ID),
        "source_key": source_key,
        "folder": parent,
        "file_name": name,
    }
    is_header = (source_key != "nasa") | F.col("line").ilike("year%")
    files_df = (
        read_folder(spark, input_dir, is_header)
        .withColumns(metadata)
        .dropna(subset="source_key")
    )
    # Add a placeholder row so the drop still appears when it has no files.
    return store(
        files_df.unionByName(
            create_small_df(spark, [(DEFAULT_DROP_ID,)], "drop_id bigint"),
            allowMissingColumns=True,
        )
    )
