"""Read and write tables and reports on any file system that Spark supports."""

import json
from collections.abc import Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from yieldframe.runtime import hadoop_path

_DOCUMENT_PART = "part-00000.json"
_CSV_OPTIONS = {"header": True, "escape": '"', "lineSep": "\n"}


@dataclass(frozen=True)
class Folder:
    """A folder of named outputs. Each write overwrites only the output with that name."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def entries(self) -> Iterator[str]:
        """Lazily list the entry names in this folder, skipping marker files and temporary files."""
        file_system, path = hadoop_path(self.spark, self.path)
        if file_system.exists(path):
            statuses = file_system.listStatusIterator(path)
            while statuses.hasNext():
                if not (name := statuses.next().getPath().getName()).startswith(
                    ("_", ".")
                ):
                    yield name

    def is_empty(self) -> bool:
        """Return whether this folder is missing or has no data entries."""
        return not any(self.entries())

    def has(self, file_name: str) -> bool:
        """Return whether data exists under ``file_name``, which must include its extension."""
        return not (self / file_name).is_empty()

    def is_complete(self) -> bool:
        """Return whether this folder has the ``_SUCCESS`` marker of a completed write."""
        file_system, marker = hadoop_path(self.spark, f"{self.path}/_SUCCESS")
        return file_system.exists(marker)

    def files(self) -> DataFrame:
        """List each data file's ``path``, ``length`` and ``modified`` time using Spark, without opening it."""
        files_df = self.spark.read.load(
            self.path, "binaryFile", recursiveFileLookup=True
        )
        path = F.col("_metadata.file_path")
        modified = F.unix_millis("modificationTime")
        return files_df.select(path.alias("path"), "length", modified.alias("modified"))

    def fingerprint(self) -> list[int | None]:
        """Return the file count and a metadata hash, to detect added, removed or rewritten data files."""
        return list(self.files().agg(F.count("*"), F.bit_xor(F.xxhash64("*"))).first())

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``<name>.parquet`` and return a DataFrame that reads it back."""
        path = f"{self.path}/{name}.parquet"
        df.write.parquet(path, mode="overwrite")
        return self.spark.read.schema(df.schema).parquet(path)

    def table(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table that an upstream job must have written. Pass ``schema`` to skip schema inference."""
        if not self.has(f"{name}.parquet"):
            raise FileNotFoundError(
                f"No {name} table in {self.path}; run the job that makes it first."
            )
        return self.spark.read.load(f"{self.path}/{name}.parquet", "parquet", schema)

    def write_csv(
        self, name: str, df: DataFrame, sort_columns: Sequence[str] = ()
    ) -> None:
        """Write ``<name>.csv`` with headers. With ``sort_columns``, rows are globally sorted across part files."""
        writer = (df.orderBy(*sort_columns) if sort_columns else df).write.mode(
            "overwrite"
        )
        writer.csv(
            f"{self.path}/{name}.csv",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            **_CSV_OPTIONS,
        )

    def csv(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read the output of ``write_csv``, preserving whitespace, line breaks and empty strings."""
        # With a null sentinel that never occurs, an unquoted empty cell is null and a quoted one is an empty string.
        return self.spark.read.csv(
            f"{self.path}/{name}.csv",
            schema,
            multiLine=True,
            nullValue="\0",
            **_CSV_OPTIONS,
        )

    def write_document(self, name: str, document: Any) -> None:
        """Write ``<name>.json`` as one line in a single part file, or as JSON Lines for a DataFrame."""
        if isinstance(document, DataFrame):
            document.write.json(
                f"{self.path}/{name}.json", mode="overwrite", ignoreNullFields=False
            )
            return
        line = json.dumps(document, default=str, ensure_ascii=False) + "\n"
        file_system, part_path = hadoop_path(
            self.spark, f"{self.path}/{name}.json/{_DOCUMENT_PART}"
        )
        with closing(file_system.create(part_path, True)) as stream:
            stream.write(line.encode())

    def document(self, name: str, missing_ok: bool = False) -> Any:
        """Read a JSON document. If missing or truncated (no final newline), raise, or return None if ``missing_ok``."""
        (file_system, part_path), content = (
            hadoop_path(self.spark, f"{self.path}/{name}.json/{_DOCUMENT_PART}"),
            b"",
        )
        if file_system.exists(part_path):
            with closing(file_system.open(part_path)) as stream:
                content = stream.readAllBytes()
        if content.endswith(b"\n"):
            return json.loads(content)
        if not missing_ok:
            raise FileNotFoundError(
                f"No {name}.json in {self.path}; run the job that makes it first."
            )
        return None


def collect_records(report_df: DataFrame) -> list[dict[str, Any]]:
    """Collect a column, source or model report to the driver as dictionaries for a JSON document."""
    return [row.asDict(recursive=True) for row in report_df.collect()]
