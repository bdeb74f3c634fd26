"""End-to-end tests that chain CLI commands as a user would."""

import json

import pytest

from hazecast.cli import build_parser, main
from hazecast.cli.commands import COMMANDS
from hazecast.models.forest import Forest, ForestSettings
from hazecast.queries.features import PAYLOADS_TO_FEATURE_TABLE_SQL
from hazecast.schemas import WEATHER_VALUE_COLUMNS
from hazecast.sources.keyed_table import KeyedTable
from tests.support import local_at, run_sql, collect_sorted

WEATHER_HEADER = ",".join(["datetime_local", *WEATHER_VALUE_COLUMNS])


@pytest.fixture
def run(spark, capsys):
    def run_command(command):
        main(command.split())
        return json.loads(capsys.readouterr().out)

    return run_command


def test_every_command_has_help(capsys):
    for name in COMMANDS:
        with pytest.raises(SystemExit, match="0"):
            build_parser().parse_args([name, "--help"])
        assert f"hazecast {name}" in capsys.readouterr().out


def test_builds_training_table_from_raw_responses_via_csv(run, awkward_data, tmp_path):
    run(f"ingest-pages --data {awkward_data} --output {tmp_path}/readings")
    run(f"ingest-weather --data {awkward_data} --output {tmp_path}/weather")
    report = run(
        f"build-training-table --data {awkward_data} --output {tmp_path}/table"
        f" --monthly-readings {tmp_path}/readings --monthly-weather {tmp_path}/weather"
    )
    assert report["rows_written"] == len(
        run_sql(PAYLOADS_TO_FEATURE_TABLE_SQL, awkward_data)
    )


def test_forecasts_from_single_sensor_csv(spark, run, tmp_path):
    lines = [
        f"{local_at(h)},1,2,3,4,5,6,7,{local_at(h - 5)}+00:00,{20 + h % 24 * 5}"
        for h in range(300)
    ]
    header = f"{WEATHER_HEADER},datetime_utc,pm25"
    # The last line is intentionally malformed.
    (tmp_path / "hours.csv").write_text("\n".join([header, *lines, "soon,,,,,,,,,"]))
    import_report = run(
        f"import-hours --folder {tmp_path}/hours.csv --id 7 --output {tmp_path}/hours"
    )
    assert import_report == dict(
        files_read=1, bad_lines=1, rows_without_hour=0, rows_written=300
    )

    input_arg = f"--input sensor_hours={tmp_path}/hours/data"
    store_arg = f"--store {tmp_path}/store"
    model_arg = f"--model {tmp_path}/model"
    assert run(f"publish-features {input_arg} {store_arg} --horizons 1 6") == {
        "rows_in_table": 270
    }
    assert run(f"define-view {store_arg}")["labels"] == {
        "shape": [270, 2],
        "columns": ["target_aqi_1", "target_aqi_6"],
    }
    train_report = run(f"train {store_arg} {model_arg} --trees 5 --gap 6")
    assert train_report["split_rows"] == {
        "train": 189 - 6,
        "validation": 40 - 6,
        "test": 41,
    }
    assert train_report["overall"]["test"]["r2"] > 0.99
    assert [line[:4] for line in train_report["test_errors"]] == ["+01h", "+06h"]
    assert Forest.load(spark, f"{tmp_path}/model").settings == ForestSettings(n_trees=5)

    assert run(f"predict {store_arg} {model_arg} --output {tmp_path}/scored") == {
        "rows_written": 162
    }
    for _ in range(2):
        run(f"forecast {input_arg} {model_arg} --output {tmp_path}/forecasts")
    assert len(run(f"compact --location {tmp_path}/forecasts")["folders_in_use"]) == 1
    forecasts_df = KeyedTable(spark, f"{tmp_path}/forecasts").read()
    assert collect_sorted(forecasts_df, "sensor_id", "target_time") == [
        (7, local_at(300)),
        (7, local_at(305)),
    ]


def test_merges_imports_and_exports_weather_files_with_mixed_schemas(run, tmp_path):
    (tmp_path / "files").mkdir()
    lines = [f"2021-04-{day}T23:00,1,2,3,4,5,6," for day in (23, 24, 25)]
    (tmp_path / "files" / "weather_2021_04.csv").write_text(
        "\r\n".join([WEATHER_HEADER, *lines])
    )
    reordered_csv = "humidity,datetime_local\n9,2021-04-01 00:00"
    (tmp_path / "files" / "weather_2021_03.csv").write_text(reordered_csv)
    weather_args = f"--weather-folder {tmp_path}/files --station 3"
    merge_report = run(f"merge-weather {weather_args} --output {tmp_path}/all")
    assert merge_report == {"files_read": 2, "bad_lines": 0, "rows_written": 4}
    (history_path,) = tmp_path.glob("all/data/*.csv")
    assert (
        history_path.read_text().splitlines()[1]
        == "3,0,2021-04-01T00:00:00.000000,,9.0,,,,,"
    )
    run(f"import-weather --folder {tmp_path}/files --id 3 --output {tmp_path}/weather")
    export_report = run(
        f"export-weather --input weather_hours={tmp_path}/weather/data --output {tmp_path}/export"
        " --first 2021-04-23 --last 2021-04-24 --ids 3"
    )
    assert export_report == {"rows_written": 2}


def test_files_to_forecast_is_idempotent(spark, run, tmp_path):
    lines_by_folder = {
        "dust": ["pm25,datetime_local,datetime_utc"]
        + [f"{h % 24},{local_at(h)},{local_at(h)}" for h in range(130)],
        "weather": [
            WEATHER_HEADER,
            *(f"{local_at(h)},1,2,3,4,5,6,7" for h in range(130)),
        ],
    }
    for folder, lines in lines_by_folder.items():
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "2024_01.csv").write_text("\n".join(lines))
    for _ in range(2):
        report = run(
            f"files-to-forecast --from-folder {tmp_path}/dust --weather-folder {tmp_path}/weather"
            f" --sensor 7 --station 3 --output {tmp_path}/work --store {tmp_path}/store"
            f" --model {tmp_path}/model --trees 2 --min-leaf 2 --min-split 5 --horizons 1 6"
        )
        assert report["training_rows"] == {"rows_in_table": 100}
    assert report["model"]["split_rows"] == {"train": 70, "validation": 15, "test": 15}
    assert Forest.load(spark, f"{tmp_path}/model").settings == ForestSettings(
        2, None, 42, 2, 5
    )
    forecasts_df = KeyedTable(spark, f"{tmp_path}/work/forecasts").read()
    assert collect_sorted(forecasts_df, "sensor_id", "target_time") == [
        (7, local_at(130)),
        (7, local_at(135)),
    ]


def test_cli_arguments_are_passed_to_plans(run, awkward_data, tmp_path):
    path_args = f"--data {awkward_data} --output {tmp_path}"
    assert run(f"nearby-stations {path_args} --radius 1 --limit 3") == {
        "rows_written": 4
    }
    period_args = "--first 2024-01-01 --last 2024-03-01"
    assert run(f"month-windows {path_args} {period_args}") == {"rows_written": 20}
    assert run(f"query column_null_profile {path_args}") == {"rows_written": 29}


def test_stream_processes_available_data_and_stops(spark, run, awkward_data, tmp_path):
    spark.read.parquet(f"{awkward_data}/pm25_readings.parquet").write.parquet(
        f"{tmp_path}/landing"
    )
    report = run(
        f"stream-current --input pm25_readings={tmp_path}/landing --output {tmp_path}/job"
    )
    assert report == {"rows_in_table": 4}
