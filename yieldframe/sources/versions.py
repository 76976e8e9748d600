"""Publish a table as immutable tagged versions, plus a latest copy that each build overwrites."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from yieldframe.domain import OUTPUT_SORT_COLUMNS
from yieldframe.runtime import run_in_parallel
from yieldframe.sources.storage import Folder

LATEST = "latest"


def version_tag(moment: datetime) -> str:
    """Format a datetime as a sortable tag, such as 20100101T000000Z. Naive datetimes are treated as UTC."""
    return (moment.astimezone(timezone.utc) if moment.tzinfo else moment).strftime(
        "%Y%m%dT%H%M%SZ"
    )


@dataclass(frozen=True)
class VersionedTable:
    """A table stored as sorted CSV in ``latest/``, for users and external tools, and as Parquet in ``versions/<tag>/``.

    Both store the schema and the build's reports alongside the data. A version's schema file is
    written last and acts as its commit marker, so an interrupted publish can be retried.
    """

    folder: Folder
    order: Sequence[str] = OUTPUT_SORT_COLUMNS

    def publish(self, df: DataFrame, tag: str, reports: Mapping[str, Any]) -> bool:
        """Publish a build under ``tag`` and make it the latest. Return False without writing if already published.

        The rows are written twice, so pass a stored or materialized table.
        """
        if not re.fullmatch(r"[\w-]+", tag) or tag == LATEST:
            raise ValueError(f"{tag!r} cannot be a version tag.")
        version_dir = self._version(tag)
        latest_dir = self._version(LATEST)
        if version_dir.has("schema.json"):
            return False
        schema_fields = [{"column": name, "type": dtype} for name, dtype in df.dtypes]
        writes = [
            partial(latest_dir.write_csv, "rows", df, self.order),
            partial(version_dir.write_table, "rows", df),
            partial(latest_dir.write_document, "schema", schema_fields),
            *(
                partial(target_dir.write_document, *report)
                for report in reports.items()
                for target_dir in (version_dir, latest_dir)
            ),
        ]
        run_in_parallel(self.folder.spark, writes)
        version_dir.write_document("schema", schema_fields)
        return True

    def read(self, tag: str = LATEST) -> DataFrame:
        """Read one version of the table."""
        schema_fields = self.report("schema", tag)
        schema = StructType.fromDDL(
            ", ".join("`{column}` {type}".format(**field) for field in schema_fields)
        )
        return (
            self._version(tag).csv("rows", schema)
            if tag == LATEST
            else self._version(tag).table("rows")
        )

    def read_labelled(self, tag: str) -> DataFrame:
        """Read a version with its tag in a leading ``version`` column, for comparing builds."""
        return self.read(tag).select(F.lit(tag).alias("version"), "*")

    def report(self, name: str, tag: str = LATEST) -> Any:
        """Read a report published with a version."""
        return self._version(tag).document(name)

    def _version(self, tag: str) -> Folder:
        return self.folder / LATEST if tag == LATEST else self.folder / "versions" / tag
