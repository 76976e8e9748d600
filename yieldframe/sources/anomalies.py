"""Parse annual global temperature anomalies from text files with an optional preamble."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldframe.domain import MONTHS
from yieldframe.functions import text
from yieldframe.functions.numeric import mean_of_present
from yieldframe.operators.columns import with_columns_no_pushdown
from yieldframe.sources import landed

ANOMALY = "global_temperature_anomaly"

# Accepted headers for the annual anomaly column, in priority order.
ANNUAL_HEADERS = ("Global_Temperature_Anomaly", "J-D", "D-N", "Annual", "Annual Mean")


def read_anomaly_files(files_df: DataFrame) -> landed.IngestionResult:
    """Parse one row per file and year, using the annual column or, if absent, the mean of the monthly columns.

    The header is the first line that starts with "year". Footers and repeated headers are dropped because
    they have no valid year. Repeated years are deduplicated by keeping the first parseable line.
    """
    body_without_preamble = F.regexp_substr(landed.body_text(), F.lit("(?idms)^year.*"))
    parsed_df = landed.parse_files(files_df.withColumn("body", body_without_preamble))
    names = F.zip_with(
        "header", "keys", lambda name, key: F.when(key.isNotNull(), name)
    )
    layout = {
        "annual_at": landed.first_position(F.col("names"), ANNUAL_HEADERS),
        "is_month": F.transform(
            "names",
            lambda name: name.isNotNull() & F.lower(name.substr(1, 3)).isin(*MONTHS),
        ),
    }
    is_invalid = F.isnull("annual_at") & ~F.array_contains("is_month", True)
    lines_df, rejected_df = landed.explode_data_lines(
        with_columns_no_pushdown(parsed_df.withColumn("names", names), layout),
        {"no annual or month header": is_invalid},
    )

    months = F.zip_with(
        "is_month",
        "cells",
        lambda is_month, value: F.when(is_month, text.number(value)),
    )
    anomaly = F.when(F.isnull("annual_at"), mean_of_present(months)).otherwise(
        text.number(landed.cell("annual"))
    )
    anomalies_df = (
        with_columns_no_pushdown(
            lines_df, {"year": text.whole_number(F.get("cells", 0)), ANOMALY: anomaly}
        )
        .dropna(subset=["year", ANOMALY])
        .groupBy("file_id", "year")
        .agg(F.min_by(ANOMALY, "line_no").alias(ANOMALY))
    )
    return landed.IngestionResult(anomalies_df, rejected_df)


def to_standard_csv(df: DataFrame) -> DataFrame:
    """Serialise each file's anomalies as a two-column CSV body that round-trips through ``read_anomaly_files``."""
    csv_lines = F.transform(
        F.sort_array(F.collect_list(F.struct("year", ANOMALY))),
        lambda row: F.concat_ws(",", row.year, row[ANOMALY]),
    )
    return df.groupBy("file_id").agg(
        F.concat_ws("\n", F.lit(f"Year,{ANNUAL_HEADERS[0]}"), csv_lines).alias("body")
    )


def anomaly_by_year(df: DataFrame) -> DataFrame:
    """Return one anomaly per year, taken from the most recently landed file containing that year."""
    return df.groupBy("year").agg(F.max_by(ANOMALY, "file_id").alias(ANOMALY))
