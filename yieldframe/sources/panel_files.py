"""Read panel CSV files into the declared panel schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from yieldframe.sources import landed
from yieldframe.sources.tables import PANEL_DATA


def read_panel_files(files_df: DataFrame) -> DataFrame:
    """Return one typed row per line, regardless of column order. Missing columns and invalid values become null."""
    schema = StructType.fromDDL(PANEL_DATA)
    parsed_df = landed.with_column_positions(
        landed.parse_files(files_df), {name: (name,) for name in schema.names}
    )
    return landed.cast_lines(landed.explode_data_lines(parsed_df, {}).rows, schema)


def read_panel_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Apply ``read_panel_files`` to all CSV files under a folder. The result is empty if there are none."""
    return read_panel_files(landed.read_folder(spark, folder))
