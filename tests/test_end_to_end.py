import shutil

import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted
from yieldframe import cli
from yieldframe.plans.workspace import CLEANED, Workspace


def test_cli_commands_run_end_to_end(spark, small_data, tmp_path, capsys):
    data_args = ["--data", small_data]
    output_args = ["--output", str(tmp_path)]
    for command in (
        ["clean", *data_args, "--fill", "median", "--bound", "temperature", "0", "30"],
        ["scale", "--method", "minmax"],
        ["engineer"],
        ["refresh", "--crops", "rice", "--years", "2010", "2011"],
        ["forecast", *data_args, "--years", "2031"],
        ["answer", *data_args],
        ["train", "--quick"],
        ["blend", "--quick"],
        ["answer", *data_args, "--trained"],
        ["explain", *data_args, "--trained"],
        ["forecast", *data_args, "--trained", "--years", "2031", "--crops", "rice"],
        ["retrain", *data_args, "--quick", "--as-of", "2021-01-01"],
        ["score", *data_args, "--version", "20210101T000000Z"],
    ):
        cli.main([*command, *output_args])
        assert "+---" in capsys.readouterr().out

    workspace = Workspace(spark, tmp_path)

    def read_report(name: str, *columns: str) -> set[tuple]:
        return set(collect_sorted(workspace.reports.csv(name), *columns))

    assert workspace.tables.table(CLEANED).agg(F.max("temperature")).first()[0] <= 30
    assert collect_sorted(
        workspace.tables.table("processed").agg(F.min("area"), F.max("area"))
    ) == [(0, 1)]
    assert len(read_report("feature_ranking")) == 30
    assert read_report("dashboard/crop_yearly_yield", "year", "crop") == {
        ("2010", "rice"),
        ("2011", "rice"),
    }
    assert (
        read_report("forecast/warming_climate", "year")
        == read_report("forecast/temperature_intervals", "year")
        == {("2031",)}
    )
    assert len(read_report("forecast/warming_yields")) == 4
    assert read_report("forecast/warming_country_yields", "year", "crop") == {
        ("2031", "rice")
    }
    assert read_report("dashboard/yield_violins", "crop") == {("rice",)}
    assert len(read_report("sampled_boosting_feature_importance")) == 35

    with pytest.raises(SystemExit, match="may not be released"):
        cli.main(["validate", "--data", str(tmp_path / "no models here"), *output_args])
    assert ("model_present", "1") in read_report(
        "release_checks", "check_name", "failed_count"
    )
