"""Parse a DataFrame of CSV files, each with its own header, in one Spark job.

Spark's CSV reader applies one column order to all files. Here each file is a row with a ``file_id`` and a
``body``; its header is resolved once with array functions and then attached to each of its data lines.
"""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from yieldframe.functions.text import empty_to_null, name_key, number, trim
from yieldframe.operators.columns import with_columns_no_pushdown
from yieldframe.operators.ordering import with_row_number
from yieldframe.runtime import materialize, create_small_df, store, union_all
from yieldframe.sources.headers import HEADER_ALIASES
from yieldframe.sources.storage import Folder
from yieldframe.sources.tables import coerce

PART_LINES = 5_000

_CELL = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'


class IngestionResult(NamedTuple):
    """The rows read from valid files, and the ``file_id`` and ``reason`` of each rejected file."""

    rows: DataFrame
    rejected: DataFrame


def read_folder(
    spark: SparkSession, folder: str, is_header: Column | None = None
) -> DataFrame:
    """Read the CSV files under a folder as ``file_id``, ``path``, ``body`` and ``lines_before``.

    File IDs start at 1, in path order. Large files are read in parallel and split into chunks of up to ``PART_LINES``
    lines, one row per chunk, each starting with the file's header. The header is the first non-blank line, or the
    first whose ``path`` and ``line`` satisfy ``is_header``.
    """
    if Folder(spark, folder).is_empty():
        return create_small_df(
            spark, [], "file_id bigint, path string, body string, lines_before bigint"
        )
    lines_df = spark.read.text(
        folder, lineSep="\n", recursiveFileLookup=True, pathGlobFilter="*.csv"
    ).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("at"),
        F.make_valid_utf8("value").alias("line"),
    )
    is_non_blank = trim(F.col("line")) != ""
    chunk_keys = ["path", "split", "part"]
    is_header_candidate = (
        is_non_blank if is_header is None else is_non_blank & is_header
    )
    chunks_df = store(
        lines_df.groupBy(
            "path", "split", F.expr(f"at div {PART_LINES}").alias("part")
        ).agg(
            F.array_join(
                F.sort_array(F.collect_list(F.struct("at", "line")))["line"], "\n"
            ).alias("text"),
            F.count_if(is_non_blank).alias("lines"),
            F.min_by("line", F.when(is_header_candidate, F.col("at"))).alias("header"),
        )
    )
    preceding_window = (
        Window.partitionBy("path")
        .orderBy("split", "part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    file_numbers_df = with_row_number(
        materialize(chunks_df.select("path").distinct()), [], ["path"], "number"
    )
    chunk_metadata_df = chunks_df.join(file_numbers_df, "path").select(
        *chunk_keys,
        (F.col("number") + 1).alias("file_id"),
        F.first("header", ignorenulls=True).over(preceding_window).alias("lead"),
        F.greatest(F.sum("lines").over(preceding_window) - 1, F.lit(0)).alias(
            "lines_before"
        ),
    )
    body = F.concat_ws("\n", "lead", "text", F.lit("")).alias("body")
    return chunks_df.join(chunk_metadata_df, chunk_keys).select(
        "file_id", "path", body, "lines_before"
    )


def body_text() -> Column:
    """Return the file body with its byte-order mark removed."""
    return F.regexp_replace("body", r"\A\x{FEFF}", "")


def parse_files(files_df: DataFrame) -> DataFrame:
    """Replace ``body`` with three arrays: the trimmed ``header``, its normalised ``keys`` and the data ``lines``.

    The key is null for a blank header cell and for every duplicate after the first occurrence.
    """
    lines = F.filter(F.split(body_text(), r"\r?\n"), lambda line: trim(line) != "")
    header = F.transform(
        _split_cells(F.get("lines", 0)), lambda value: empty_to_null(trim(value))
    )
    unique_keys = F.transform(
        "keys",
        lambda key, index: F.when(F.array_position("keys", key) == index + 1, key),
    )
    parsed_df = (
        with_columns_no_pushdown(files_df, {"lines": lines})
        .drop("body")
        .withColumn("header", header)
    )
    return with_columns_no_pushdown(
        parsed_df.withColumn("keys", F.transform("header", name_key)),
        {
            "keys": unique_keys,
            "lines": F.slice("lines", 2, F.greatest(F.size("lines"), F.lit(0))),
        },
    )


def with_column_positions(
    parsed_df: DataFrame, aliases: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add ``<column>_at`` for each standard column: its 1-based position in the header, or null if missing."""
    other_keys = F.transform(
        "keys",
        lambda key, index: F.when(~F.col("country_at").eqNullSafe(index + 1), key),
    )
    with_country_df = with_columns_no_pushdown(
        parsed_df, {"country_at": first_position(F.col("keys"), aliases["country"])}
    )
    positions = {
        f"{name}_at": first_position(F.col("other_keys"), keys)
        for name, keys in aliases.items()
        if name != "country"
    }
    return with_columns_no_pushdown(
        with_country_df.withColumn("other_keys", other_keys), positions
    ).drop("other_keys")


def first_position(names: Column, candidates: Sequence[str]) -> Column:
    """Return the 1-based position in ``names`` of the first matching candidate, or null if none matches."""

    def find_position(candidate: str) -> Column:
        if candidate.endswith("*"):
            return F.array_position(
                F.transform(names, lambda name: name.startswith(candidate[:-1])), True
            )
        return F.array_position(names, candidate)

    return F.coalesce(
        *(F.nullifzero(find_position(candidate)) for candidate in candidates)
    ).cast("int")


def unmapped_headers(columns: Iterable[str]) -> Column:
    """Return the header with the standard ``columns`` and any blank or duplicate cells set to null."""
    mapped_positions = F.array_compact(F.array(*(f"{name}_at" for name in columns)))
    return F.transform(
        "header",
        lambda name, index: F.when(
            F.get("keys", index).isNotNull()
            & ~F.array_contains(mapped_positions, index + 1),
            name,
        ),
    )


def missing_column_checks(*columns: str) -> dict[str, Column]:
    """Build checks for ``explode_data_lines`` that reject files missing any of the standard ``columns``."""
    return {f"no {name} header": F.isnull(f"{name}_at") for name in columns}


def explode_data_lines(
    parsed_df: DataFrame, rejection_checks: Mapping[str, Column]
) -> IngestionResult:
    """Explode valid files into one row per data line, with a 1-based ``line_no`` and ``cells``; reject the rest."""
    reason = F.when(F.isnull("header"), "no header line")
    for description, condition in rejection_checks.items():
        reason = reason.when(condition, description)
    lines_df = parsed_df.select(
        "*",
        F.posexplode(F.when(reason.isNull(), F.col("lines"))).alias("line_no", "line"),
    )
    first_line_no = (
        F.col("lines_before") + 1 if "lines_before" in parsed_df.columns else 1
    )
    rows_df = with_columns_no_pushdown(
        lines_df.drop("lines"),
        {
            "line_no": F.col("line_no") + first_line_no,
            "cells": _split_cells(F.col("line")),
        },
    )
    return IngestionResult(
        rows_df,
        parsed_df.select("file_id", reason.alias("reason")).dropna(subset="reason"),
    )


def cell(column: str) -> Column:
    """Return a line's raw value for a standard column, or null if it is missing from the file or line."""
    return F.try_element_at("cells", f"{column}_at")


def cast_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Select ``file_id``, ``line_no`` and the standard columns cast to ``schema``. Invalid values become null."""

    def cast_column(column: StructField) -> Column:
        if isinstance(column.dataType, DoubleType):
            return F.try_element_at("numbers", f"{column.name}_at")
        return coerce(cell(column.name), StringType(), column.dataType)

    parsed_df = lines.withColumn("numbers", F.transform("cells", number))
    return parsed_df.select(
        "file_id",
        "line_no",
        *(cast_column(column).alias(column.name) for column in schema),
    )


def describe_headers(files_df: DataFrame) -> DataFrame:
    """Return one row per header cell of each file, with its normalised key and the standard column it maps to."""
    parsed_df = parse_files(files_df.select("file_id", "source_key", "body"))

    def resolve_layout(
        source_key: str, aliases: Mapping[str, Sequence[str]]
    ) -> DataFrame:
        positions = F.array(*(f"{name}_at" for name in aliases))
        return with_column_positions(
            parsed_df.filter(F.col("source_key") == source_key), aliases
        ).select(
            "file_id",
            "source_key",
            "header",
            positions.alias("positions"),
            F.lit(list(aliases)).alias("names"),
        )

    column_no = F.col("index") + 1
    standard_name_position = F.nullifzero(
        F.array_position("positions", column_no)
    ).cast("int")
    return (
        union_all(resolve_layout(*source) for source in HEADER_ALIASES.items())
        .select("*", F.posexplode("header").alias("index", "cell"))
        .select(
            "file_id",
            "source_key",
            column_no.alias("column_no"),
            F.col("cell").alias("header"),
            name_key(F.col("cell")).alias("name_key"),
            F.try_element_at("names", standard_name_position).alias("standard_name"),
        )
    )


def _split_cells(line: Column) -> Column:
    """Split a CSV line into unquoted cells. Empty cells become null."""

    def unquote(value: Column) -> Column:
        unescaped = F.replace(
            value.substr(F.lit(2), F.length(value) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(value.like('"%"'), unescaped).otherwise(value)

    unquoted_cells = F.transform(
        F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_CELL)), unquote
    )
    return F.transform(
        F.when(line.contains('"'), unquoted_cells).otherwise(F.split(line, ",")),
        empty_to_null,
    )
