"""Parse economic indicators per country and year from API payloads or saved CSV files."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldframe.functions import text
from yieldframe.operators.columns import with_columns_no_pushdown
from yieldframe.runtime import spread
from yieldframe.sources import landed
from yieldframe.sources.headers import HEADER_ALIASES

# Maps World Bank API indicator codes to output column names.
INDICATORS = {
    "SP.POP.TOTL": "population",
    "NY.GDP.PCAP.CD": "gdp_per_capita",
    "EN.ATM.CO2E.PC": "co2_emissions_per_capita",
    "AG.LND.AGRI.ZS": "agricultural_land_pct",
}


def parse_indicator_records(payloads_df: DataFrame) -> DataFrame:
    """Explode ``[meta, [record, ...]]`` JSON bodies into one row per valid record, with its array ``position``.

    Malformed bodies, array elements that are not records, aggregate regions and records without a
    country or year are skipped. If an object has duplicate keys, the last value is used.
    """
    # Duplicate keys are valid JSON, but without this setting the parser treats the body as malformed.
    payloads_df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")

    def get_field(path: str) -> Column:
        return F.try_variant_get("record", f"$.{path}", "string")

    # The parser stops after one JSON value, so append a sentinel to detect trailing content: it is only reached if
    # that value is the whole body. Using the body's own hash prevents a payload from spoofing the sentinel.
    sentinel = F.md5("body")
    document = F.try_parse_json(
        F.concat(F.lit("["), "body", F.lit(',"'), sentinel, F.lit('"]'))
    )
    is_fully_parsed = F.try_variant_get("document", "$[1]", "string") == F.col(
        "sentinel"
    )
    record_array = F.when(
        is_fully_parsed, F.try_variant_get("document", "$[0][1]", "array<variant>")
    )
    records_df = (
        with_columns_no_pushdown(
            payloads_df, {"document": document, "sentinel": sentinel}
        )
        .select(
            "payload_id",
            "indicator",
            "fetched_at",
            F.posexplode(record_array).alias("position", "record"),
        )
        .filter(~get_field("region.value").eqNullSafe("Aggregates"))
    )
    fields = {
        "country": get_field("country.value"),
        "country_code": get_field("countryiso3code"),
        "year": get_field("date"),
        "value": get_field("value"),
    }
    typed_fields = {
        "country": text.standard_country(F.col("country")),
        "country_code": text.empty_to_null(F.col("country_code")),
        "year": text.whole_number(F.col("year")),
        "value": text.number(F.col("value")),
    }
    return with_columns_no_pushdown(
        records_df.withColumns(fields).drop("record"), typed_fields
    ).dropna(subset=["country", "year"])


def latest_indicators(
    payloads_df: DataFrame, indicators: Mapping[str, str] = INDICATORS
) -> DataFrame:
    """Return the latest non-null value of each indicator per country and year. Supports streaming input."""
    records_df = parse_indicator_records(
        spread(payloads_df.filter(F.col("indicator").isin(*indicators)))
    )
    recency = F.when(
        F.isnotnull("value"), F.struct("fetched_at", "payload_id", "position")
    )
    latest_values = (
        F.max_by("value", F.when(F.col("indicator") == code, recency)).alias(name)
        for code, name in indicators.items()
    )
    return (
        records_df.groupBy("country", "year")
        .agg(F.min("country_code").alias("country_code"), *latest_values)
        .select("country", "country_code", "year", *indicators.values())
    )


def read_indicator_files(files_df: DataFrame) -> landed.IngestionResult:
    """Unpivot wide CSV files into one row per line and indicator. Every non-key column is treated as an indicator."""
    aliases = HEADER_ALIASES["world_bank"]
    parsed_df = landed.with_column_positions(landed.parse_files(files_df), aliases)
    parsed_df = parsed_df.withColumn("indicators", landed.unmapped_headers(aliases))
    lines_df, rejected_df = landed.explode_data_lines(
        parsed_df, landed.missing_column_checks("country", "year")
    )
    keys = {
        "country": text.standard_country(landed.cell("country")),
        "country_code": landed.cell("country_code"),
        "year": text.whole_number(landed.cell("year")),
    }
    unpivoted_df = (
        with_columns_no_pushdown(lines_df, keys)
        .dropna(subset=["country", "year"])
        .select("*", F.posexplode("indicators").alias("index", "indicator_name"))
        .dropna(subset="indicator_name")
        .select(
            "file_id",
            "line_no",
            *keys,
            "indicator_name",
            text.number(F.get("cells", "index")).alias("value"),
        )
    )
    return landed.IngestionResult(unpivoted_df, rejected_df)


def indicators_by_file(
    lines: DataFrame, indicators: Mapping[str, str] = INDICATORS
) -> DataFrame:
    """Pivot ``read_indicator_files`` rows to the first non-null value of each indicator per file, country and year."""
    line_no = F.when(F.isnotnull("value"), F.col("line_no"))
    first_values = (
        F.min_by("value", F.when(F.col("key") == name, line_no)).alias(name)
        for name in indicators.values()
    )
    keyed_df = lines.withColumn("key", text.name_key(F.col("indicator_name")))
    country_code = F.min("country_code").alias("country_code")
    lines = F.count_distinct("line_no").alias("line_count")
    return keyed_df.groupBy("file_id", "country", "year").agg(
        country_code, *first_values, lines
    )
