"""Locate the input tables and conform them to their declared schemas."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType

from yieldframe.domain import KEY_COLUMNS, MONTHS, ROW_ID, TARGET
from yieldframe.functions import text
from yieldframe.runtime import create_small_df
from yieldframe.sources.headers import HEADER_ALIASES
from yieldframe.sources.storage import Folder


@dataclass(frozen=True)
class Table:
    """An input table definition. Each ``required`` entry is a column name or a tuple of alternatives."""

    name: str
    ddl: str
    required: Sequence[str | tuple[str, ...]]
    aliases: Mapping[str, Sequence[str]] = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        """The declared schema."""
        return StructType.fromDDL(self.ddl)


_KEY_AND_MEASURES = (
    "country string, crop string, year int, temperature double, rainfall double, co2_emission double, "
    "humidity double, yield double, area double, production double, extreme_weather_events int"
)
PANEL_DATA = f"{_KEY_AND_MEASURES}, synthetic_data_used boolean, data_source string"

# Maps each standard hydrology column to the source column it averages.
HYDROLOGY_MEASURES = {
    "usgs_soil_moisture": "soil_moisture",
    "usgs_streamflow_index": "streamflow",
}

CROP_PANEL = Table(
    "crop_panel",
    f"row_id bigint, {PANEL_DATA}, reported_at timestamp_ntz",
    (*KEY_COLUMNS, TARGET),
)
FALLBACK_PANEL = Table("fallback_panel", _KEY_AND_MEASURES, KEY_COLUMNS)
CROP_EXPORT = Table(
    "crop_export",
    "country string, crop string, year int, element string, value double",
    KEY_COLUMNS,
    HEADER_ALIASES["fao"],
)
INDICATOR_PAYLOADS = Table(
    "indicator_payloads",
    "payload_id bigint, indicator string, fetched_at timestamp_ntz, body string",
    ("payload_id", "indicator", "fetched_at", "body"),
)
STATION_RAINFALL = Table(
    "station_rainfall",
    "country string, country_code string, year int, rainfall double, "
    + ", ".join(f"{month} double" for month in MONTHS),
    ("country", "year", ("rainfall", *MONTHS)),
    HEADER_ALIASES["noaa"],
)
HYDROLOGY_READINGS = Table(
    "hydrology_readings",
    "country string, country_code string, year int, soil_moisture double, streamflow double",
    ("country", "year"),
    {
        HYDROLOGY_MEASURES.get(name, name): keys
        for name, keys in HEADER_ALIASES["usgs"].items()
    },
)
LANDED_FILES = Table(
    "landed_files",
    "file_id bigint, drop_id bigint, source_key string, folder string, file_name string, "
    "modified_at timestamp_ntz, body string",
    ("file_id", "source_key", "body"),
)
WHATIF_REQUESTS = Table(
    "whatif_requests",
    "request_id bigint, requested_at timestamp_ntz, country string, crop string, year int, temperature double, "
    "rainfall double, co2_emission double, humidity double, model string",
    ("request_id",),
)
COUNTRY_PROFILES = Table(
    "country_profiles",
    "country string, base_temp double, base_rain double, base_humidity double, area_scale double, adaptation double",
    ("country",),
)
CROP_PROFILES = Table(
    "crop_profiles",
    "crop string, optimal_temp double, optimal_rain double, base_yield double, base_area double, "
    "heat_sensitivity double",
    ("crop",),
)
SAVED_TREES = Table(
    "saved_trees",
    "tree_id bigint, model string, weight double, nodes array<struct<feature: string, threshold: double, "
    "left_node: int, right_node: int, leaf_value: double, cover: bigint>>",
    ("tree_id", "model", "weight", "nodes"),
)

_TEXT_READERS = {
    "double": text.number,
    "int": text.whole_number,
    "boolean": text.truth_value,
}


def locate(spark: SparkSession, data_dir: str, table: Table) -> str | None:
    """Find the ``<name>.parquet`` or ``<name>.csv`` file or folder in ``data_dir``, preferring Parquet."""
    candidates = (
        f"{data_dir}/{table.name}.{extension}" for extension in ("parquet", "csv")
    )
    return next(
        (path for path in candidates if not Folder(spark, path).is_empty()), None
    )


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """Read a table as stored. CSV columns remain strings until ``conform`` casts them."""
    return (
        spark.read.csv(path, header=True, escape='"')
        if path.endswith(".csv")
        else spark.read.parquet(path)
    )


def require_table_path(spark: SparkSession, data_dir: str, table: Table) -> str:
    """Return the path of a required table, raising ``FileNotFoundError`` if it is missing."""
    path = locate(spark, data_dir, table)
    if path is None:
        raise FileNotFoundError(f"No {table.name} table in {data_dir}.")
    return path


def read_table(
    spark: SparkSession, data_dir: str, table: Table, missing_ok: bool = False
) -> DataFrame:
    """Read a table in its declared schema. If it is missing, raise, or return an empty DataFrame if ``missing_ok``.

    A panel without ``row_id`` is assigned IDs in read order.
    """
    if missing_ok and locate(spark, data_dir, table) is None:
        return create_small_df(spark, [], table.schema)
    raw_df = read_raw(spark, require_table_path(spark, data_dir, table))
    if needs_row_ids(raw_df, table):
        raw_df = raw_df.withColumn(ROW_ID, F.monotonically_increasing_id())
    return conform(raw_df, table)


def needs_row_ids(raw_df: DataFrame, table: Table) -> bool:
    """Return whether the input is a crop panel without a ``row_id`` column."""
    return table is CROP_PANEL and ROW_ID not in map(text.column_key, raw_df.columns)


def read_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw panel, where each row is one report for a country, crop and year."""
    return read_table(spark, data_dir, CROP_PANEL)


def resolve_columns(columns: Sequence[str], table: Table) -> dict[str, str]:
    """Map each declared column to its match in ``columns``. Raise if a required column is missing."""
    unmatched_columns = {text.column_key(name): name for name in reversed(columns)}
    column_mapping = {}
    for name in table.schema.names:
        key = next(
            (
                alias
                for alias in table.aliases.get(name, (name,))
                if alias in unmatched_columns
            ),
            None,
        )
        if key:
            column_mapping[name] = unmatched_columns.pop(key)
    for requirement in table.required:
        alternatives = (requirement,) if isinstance(requirement, str) else requirement
        if column_mapping.keys().isdisjoint(alternatives):
            raise ValueError(
                f"{table.name} has no {' or '.join(alternatives)} column; it has {list(columns)}."
            )
    return column_mapping


def conform(df: DataFrame, table: Table) -> DataFrame:
    """Rename, cast and reorder columns to match the schema. Missing columns become null and extras are dropped."""
    schema = table.schema
    if df.schema.simpleString() == schema.simpleString():
        return df
    column_mapping = resolve_columns(df.columns, table)

    def conform_column(name: str, target_type: DataType) -> Column:
        if name not in column_mapping:
            return F.lit(None).cast(target_type)
        return coerce(
            quoted_col(column_mapping[name]),
            df.schema[column_mapping[name]].dataType,
            target_type,
        )

    return df.select(
        *(
            conform_column(column.name, column.dataType).alias(column.name)
            for column in schema
        )
    )


def coerce(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Cast a column to ``target_type``. Values that cannot be converted become null."""
    type_name = target_type.simpleString()
    if source_type.simpleString() == type_name:
        return value
    if isinstance(source_type, StringType) and type_name in _TEXT_READERS:
        return _TEXT_READERS[type_name](value)
    return value.try_cast(target_type)


def quoted_col(name: str) -> Column:
    """Return a quoted reference to a source column whose name may contain dots or backticks."""
    return F.col("`{}`".format(name.replace("`", "``")))
