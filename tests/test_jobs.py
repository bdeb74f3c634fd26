"""Tests for batch job quarantine, reporting, idempotency and resuming after failure."""

from datetime import UTC, datetime

import pytest

from hazecast.jobs import end_to_end, ingestion, preparation
from hazecast.plans.features import pack_targets
from hazecast.queries.features import (
    FORECAST_FEATURES_SQL,
    PAYLOADS_TO_FEATURE_TABLE_SQL,
)
from hazecast.sources.feature_store import FeatureStore
from hazecast.sources.tables import Tables
from tests.support import (
    NAN,
    assert_same_rows,
    make_df,
    make_hour_row,
    run_sql,
    collect_sorted,
    utc_at,
)


@pytest.fixture
def tables(spark, awkward_data):
    return Tables(spark, awkward_data)


def read_quarantine(spark, output_dir, category):
    return spark.read.parquet(f"{output_dir}/quarantine/{category}")


def rows_per_sensor(df):
    return dict(collect_sorted(df.groupBy("sensor_id").count()))


def test_reingestion_overwrites_only_chunks_in_input(spark, tables, tmp_path):
    pages_df = tables["measurement_pages"]
    first_fetch_df = pages_df.where(pages_df["fetched_at"] == utc_at(0))
    first_result = ingestion.ingest_measurement_pages(first_fetch_df, str(tmp_path))
    assert rows_per_sensor(first_result.table) == {1: 5, 2: 5, 3: 4}

    for _ in range(2):
        rerun_result = ingestion.ingest_measurement_pages(
            pages_df.exceptAll(first_fetch_df), str(tmp_path)
        )
        assert rows_per_sensor(rerun_result.table) == {1: 1005, 3: 4}
    assert len(rerun_result.table.collect()) == 1009
    assert rerun_result.report == {"incomplete_pages": 10, "rows_written": 1005}
    assert collect_sorted(
        read_quarantine(spark, tmp_path, "incomplete_pages").groupBy("reason").count()
    ) == [
        ("missing_or_repeated_page", 4),
        ("no_last_page", 1),
        ("pages_after_the_last", 2),
        ("unreadable_page", 3),
    ]
    (empty_chunk_file,) = tmp_path.glob("data/sensor_id=2/chunk=2019_12/*.csv")
    assert empty_chunk_file.read_text() == "datetime_utc,datetime_local,pm25\n"


def test_weather_ingestion_quarantines_invalid_documents(spark, tables, tmp_path):
    documents_df = tables["weather_documents"]
    for _ in range(2):
        result = ingestion.ingest_weather_documents(documents_df, str(tmp_path))
    assert result.report == {"unsound_documents": 4, "rows_written": 244}
    assert len(result.table.collect()) == 244
    quarantined_df = read_quarantine(spark, tmp_path, "unsound_documents").drop(
        "reason"
    )
    assert collect_sorted(quarantined_df) == collect_sorted(
        documents_df.where("document_id IN (4, 5, 7, 9)")
    )


def test_export_includes_start_and_excludes_end(tables, tmp_path):
    start, end = (datetime(2019, 12, 23, hour, tzinfo=UTC) for hour in (1, 2))
    pages_df = tables["measurement_pages"]
    result = ingestion.export_period_readings(
        pages_df, str(tmp_path), start, end, sensor_ids=[1, 2]
    )
    assert result.report == {"rows_written": 4}
    assert collect_sorted(result.table, "min(datetime_utc)") == [
        ("2019-12-23T01:00:00Z",)
    ]
    with pytest.raises(ValueError, match="offset"):
        ingestion.export_period_readings(
            pages_df, str(tmp_path), start.replace(tzinfo=None), end
        )


def test_merge_records_source_file_of_malformed_lines(spark, tables, tmp_path):
    result = ingestion.merge_reading_files(tables["reading_files"], str(tmp_path))
    assert result.report == {"files_read": 6, "bad_lines": 6, "rows_written": 4}
    bad_lines_df = read_quarantine(spark, tmp_path, "bad_lines").where(
        "file_name = 'b.csv'"
    )
    assert collect_sorted(bad_lines_df, "line", "reason") == [
        ("low,x,u,1", "not_a_number")
    ]


def test_refresh_monthly_chunks_is_idempotent(tables, tmp_path):
    inputs = tables["pm25_readings"], tables["measurement_pages"], str(tmp_path)
    first_run_rows = collect_sorted(ingestion.refresh_monthly_chunks(*inputs).table)
    rerun_result = ingestion.refresh_monthly_chunks(*inputs)
    assert collect_sorted(rerun_result.table) == first_run_rows
    assert rerun_result.report == {"downloads_used": 3}
    assert {chunk for sensor_id, chunk, *_ in first_run_rows if sensor_id == 2} == {
        "",
        "007",
    }
    assert list(tmp_path.glob("data/*/chunk=007/*.parquet"))


def test_consolidation_sorts_readings_and_quarantines_invalid_timestamps(
    spark, tables, tmp_path
):
    result = preparation.consolidate_readings(tables["pm25_readings"], str(tmp_path))
    files = sorted(tmp_path.glob("data/*.csv"))
    rows = [
        line.split(",") for file in files for line in file.read_text().splitlines()[1:]
    ]
    keys = [(int(row[0]), int(row[1])) for row in rows]
    assert keys == sorted(set(keys))

    invalid_df = read_quarantine(spark, tmp_path, "invalid_readings")
    assert result.report == {
        "invalid_readings": invalid_df.count(),
        "rows_written": len(keys),
    }
    assert ("n/a", "invalid_time") in collect_sorted(
        invalid_df, "datetime_utc", "reason"
    )


def test_reports_data_profile_before_and_after_cleaning(spark, tmp_path):
    readings = [(0, 20.0), (0, 20.0), (1, NAN), (1, None), (2, 985.0)]
    rows = [
        make_hour_row(row_id, 1, *reading, humidity=None)
        for row_id, reading in enumerate(readings)
    ]
    hours_df = make_df(spark, "sensor_hours", rows)

    report = preparation.clean_sensor_hours(hours_df, f"{tmp_path}/clean").report
    before, after = report["before"], report["after"]
    assert (before["rows"], before["columns"], before["missing"]["pm25"]) == (5, 13, 2)
    assert (after["rows"], after["columns"], after["missing"]["humidity"]) == (2, 11, 2)
    assert report["repeated_rows"] == 2

    aqi_result = preparation.add_aqi(hours_df, str(tmp_path))
    assert aqi_result.report == {"rows_without_aqi": 1, "rows_written": 2}
    missing_aqi_df = read_quarantine(spark, tmp_path, "rows_without_aqi")
    assert collect_sorted(missing_aqi_df, "pm25", "reason") == [(985, "above_scale")]


def test_pipeline_resumes_after_last_completed_stage(
    spark, tables, awkward_data, tmp_path, monkeypatch
):
    def run_pipeline(sensors_df):
        return end_to_end.payloads_to_feature_table(
            tables["measurement_pages"],
            tables["weather_documents"],
            sensors_df,
            FeatureStore(spark, f"{tmp_path}/store"),
            f"{tmp_path}/stages",
        )

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(preparation, "hourly_aqi_table", raise_interrupted)
        run_pipeline(tables["sensors"])

    for expected_resumed in ([True, True, False, False], [True] * 4):
        result = run_pipeline(tables["sensors"])
        assert [
            stage["resumed"] for stage in result.report.values()
        ] == expected_resumed
        assert result.report["readings"]["rows_written"] == 1009
        expected = run_sql(PAYLOADS_TO_FEATURE_TABLE_SQL, awkward_data)
        assert_same_rows(pack_targets(result.table), expected)

    changed_input_result = run_pipeline(tables["sensors"].where("sensor_id <> 2"))
    assert not any(stage["resumed"] for stage in changed_input_result.report.values())
