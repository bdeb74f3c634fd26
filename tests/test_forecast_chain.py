"""Tests that the files-to-forecast pipeline avoids redundant computation and caching."""

from hazecast.jobs import ingestion
from hazecast.session import cached
from hazecast.sources.monthly_files import READING_FILES, parse_file_lines
from hazecast.sources.tables import stage
from tests.support import make_df, get_physical_plan, collect_sorted


def reading_files(spark, *csv_texts):
    rows = [
        {"file_id": n, "sensor_id": 1, "file_name": f"{n}.csv", "csv_text": text}
        for n, text in enumerate(csv_texts)
    ]
    return stage(make_df(spark, "reading_files", rows), "files")


def test_splits_file_into_lines_once(spark):
    # The extra carriage returns are synthetic test data.
    files_df = reading_files(
        spark, "\r\npm25\r\n1\n\n2\r\r\n3\r4\r\n", "pm25", "", None
    )
    lines_df = parse_file_lines(files_df, READING_FILES)
    assert get_physical_plan(lines_df).count("array_remove(") == 1
    assert collect_sorted(lines_df, "file_id", "line") == [
        (0, "1"),
        (0, "2\r"),
        (0, "3\r4"),
    ]


def test_caches_raw_text_only_for_malformed_lines(spark, tmp_path, monkeypatch):
    cached_lines = []

    def cached_spy(lines_df):
        cached_lines.extend(collect_sorted(lines_df, "line"))
        return cached(lines_df)

    monkeypatch.setattr(ingestion, "cached", cached_spy)
    # The malformed line is synthetic test data.
    result = ingestion.merge_reading_files(
        reading_files(spark, "pm25\n1\nhigh"), str(tmp_path)
    )
    assert cached_lines == [("high",), (None,)]
    assert collect_sorted(result.table, "pm25") == [(1.0,)]
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine/bad_lines")
    assert collect_sorted(quarantined_df, "line", "reason") == [
        ("high", "not_a_number")
    ]
