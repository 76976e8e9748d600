"""Streaming results match batch results regardless of arrival order, restarts and replays."""

import shutil
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward import PAYLOADS
from tests.support import panel, reports, collect_sorted, write_rows
from yieldframe.domain import KEY_COLUMNS
from yieldframe.plans import streams
from yieldframe.plans.ingestion import ingest_hydrology
from yieldframe.sources.indicators import latest_indicators
from yieldframe.sources.stations import mean_hydrology
from yieldframe.sources.storage import Folder
from yieldframe.sources.tables import (
    CROP_PANEL,
    HYDROLOGY_READINGS,
    INDICATOR_PAYLOADS,
    WHATIF_REQUESTS,
)
from yieldframe.streaming import feeds
from yieldframe.streaming.inbox import process_available, read_inbox
from yieldframe.streaming.tables import StreamedTable


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path))


class CrashesAfterStoring(StreamedTable):
    def store_batch(self, batch_df, batch_id):
        super().store_batch(batch_df, batch_id)
        raise RuntimeError("stopped before the batch was recorded as done")


@pytest.mark.parametrize(
    "compact_every", [2, 20], ids=["across a compaction", "without one"]
)
def test_merge_keeps_late_arriving_first_report_and_replay_is_idempotent(
    folder, tmp_path, compact_every
):
    overrides = [
        {"yield": 1.0},
        {},
        {"year": 2001},
        {"humidity": 101.0},
        {"crop": None},
    ]
    first, second, other_key, out_of_range, missing_key = reports(*overrides)
    write_rows(tmp_path / "in/1.parquet", CROP_PANEL, [second, other_key, out_of_range])
    stream_df = read_inbox(folder / "in", CROP_PANEL)
    merged = StreamedTable(
        feeds.merge_reports(stream_df),
        folder / "panel",
        KEY_COLUMNS,
        compact_every=compact_every,
    )
    quarantine = StreamedTable(feeds.rejected_reports(stream_df), folder / "quarantine")
    assert merged.read().isEmpty()

    process_available([merged.writer(), quarantine.writer()])
    assert collect_sorted(merged.read(), "row_id", "yield", "report_count") == [
        (2, 3, 1),
        (3, 3, 1),
    ]

    write_rows(tmp_path / "in/2.parquet", CROP_PANEL, [first, missing_key])
    with pytest.raises(StreamingQueryException):
        process_available(
            [
                CrashesAfterStoring(
                    merged.stream,
                    merged.folder,
                    KEY_COLUMNS,
                    compact_every=compact_every,
                ).writer()
            ]
        )
    process_available([merged.writer(), quarantine.writer()])
    assert collect_sorted(merged.read(), "row_id", "yield", "report_count") == [
        (1, 1, 2),
        (3, 3, 1),
    ]
    assert collect_sorted(quarantine.read(), "row_id", "reason") == [
        (4, "humidity out of bounds"),
        (5, "missing crop"),
    ]


def test_late_arriving_stale_fetch_is_ignored(folder, tmp_path):
    def write_payload(payload_id: int, year: int, body: str) -> None:
        payload = {
            "payload_id": payload_id,
            "indicator": "SP.POP.TOTL",
            "fetched_at": datetime(year, 1, 1),
            "body": body,
        }
        write_rows(tmp_path / f"in/{payload_id}.parquet", INDICATOR_PAYLOADS, [payload])

    write_payload(1, 2025, PAYLOADS[0])
    stream_df = read_inbox(folder / "in", INDICATOR_PAYLOADS)
    cache = StreamedTable(
        latest_indicators(stream_df), folder / "cache", ["country", "year"]
    )
    process_available([cache.writer()])
    write_payload(2, 2024, PAYLOADS[0].replace("2.5", "9"))
    write_payload(3, 2026, PAYLOADS[1])
    process_available([cache.writer()])
    assert collect_sorted(cache.read(), "country", "country_code", "population") == [
        ("Aland", "AL", 2.5),
        ("USA", None, None),
    ]


def test_hydrology_stream_reads_stored_column_names(
    spark, small_data, folder, tmp_path
):
    (tmp_path / "in").mkdir()
    shutil.copy(f"{small_data}/hydrology_readings.parquet", tmp_path / "in")
    stream_df = read_inbox(folder / "in", HYDROLOGY_READINGS)
    means = StreamedTable(
        mean_hydrology(stream_df), folder / "means", ["country", "year"]
    )
    process_available([means.writer()])
    assert collect_sorted(means.read()) == list(
        map(pytest.approx, collect_sorted(ingest_hydrology(spark, small_data)))
    )


def test_table_replay_uses_multiple_batches_and_is_idempotent(
    spark, small_data, tmp_path
):
    first_result = collect_sorted(
        streams.stream_hydrology_means(spark, small_data, tmp_path)
    )
    assert (
        pq.read_metadata(f"{small_data}/hydrology_readings.parquet").num_row_groups == 1
    )
    assert set(
        pq.read_table(tmp_path / "streams/hydrology_means/means/rows")[
            "batch"
        ].to_pylist()
    ) == {0, 1, 2}
    assert (
        collect_sorted(streams.stream_hydrology_means(spark, small_data, tmp_path))
        == first_result
    )


@pytest.mark.parametrize("first_files", [1, 3], ids=["dealt into files", "in place"])
def test_new_file_is_processed_once_and_other_source_changes_are_rejected(
    spark, small_data, tmp_path, first_files
):
    def write_readings(file_no: int) -> None:
        readings = [{"country": "Aland", "year": 2001, "streamflow": 1.0}] * 10
        write_rows(
            tmp_path / f"in/hydrology_readings.parquet/{file_no}.parquet",
            HYDROLOGY_READINGS,
            readings,
        )

    def run_and_count(data_dir: str = str(tmp_path / "in")) -> int:
        return (
            streams.stream_hydrology_means(spark, data_dir, tmp_path / "out")
            .first()
            .reading_count
        )

    for file_no in range(first_files):
        write_readings(file_no)
    assert run_and_count() == 10 * first_files
    write_readings(9)
    assert run_and_count() == run_and_count() == 10 * first_files + 10
    assert (tmp_path / "out/streams/hydrology_means/inbox").exists() == (
        first_files == 1
    )

    with pytest.raises(ValueError, match="another output folder"):
        run_and_count(small_data)
    write_readings(0)
    with pytest.raises(ValueError, match="changed or removed"):
        run_and_count()


def test_read_scans_only_latest_snapshot_and_later_batches(folder, tmp_path):
    for file_no, report in enumerate(
        reports(*({"year": 2000 + i % 2} for i in range(5)))
    ):
        write_rows(tmp_path / f"in/{file_no}.parquet", CROP_PANEL, [report])
    stream_df = feeds.yearly_risk(
        read_inbox(folder / "in", CROP_PANEL, files_per_batch=1)
    )
    risk_table = StreamedTable(stream_df, folder / "risk", ["year"], compact_every=2)
    process_available([risk_table.writer()])
    assert collect_sorted(risk_table.read(), "year", "report_count") == [
        (2000, 3),
        (2001, 2),
    ]
    assert {
        tuple(path.split("/")[-3:-1]) for path in risk_table.read().inputFiles()
    } == {
        ("snapshots", "batch=3"),
        ("rows", "batch=4"),
    }
