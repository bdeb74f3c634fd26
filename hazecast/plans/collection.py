"""Plan monthly fetch windows, then validate and deduplicate the landed responses."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.functions.clock import chunk_label, to_utc_wall_clock
from hazecast.operators.rows import latest_rows

HISTORY_START = date(2019, 5, 23)
HISTORY_END = date(2025, 3, 4)

# A page with fewer results than this is the last page of its download.
PAGE_SIZE = 1000

WINDOW_KEY = ("sensor_id", "datetime_from")
DOWNLOAD_KEY = (*WINDOW_KEY, "fetched_at")


def pm25_sensors(sensors: DataFrame) -> DataFrame:
    """Return the `sensor_id` and `location_id` of each PM2.5 sensor."""
    return sensors.where("parameter_name = 'pm25'").select("sensor_id", "location_id")


def build_monthly_windows(
    sensors: DataFrame, start: date = HISTORY_START, end: date = HISTORY_END
) -> DataFrame:
    """Split the range from `start` to `end` into one request window per PM2.5 sensor and month.

    Window k begins k calendar months after `start`. The last window is truncated at `end`.
    """
    months = max(0, 12 * (end.year - start.year) + end.month - start.month)
    return (
        pm25_sensors(sensors)
        .selectExpr("*", f"explode(sequence(0, {months})) AS window_no")
        .selectExpr(
            "*",
            f"add_months(DATE '{start}', window_no) AS start_date",
            f"least(add_months(DATE '{start}', window_no + 1), DATE '{end}') AS end_date",
        )
        .where(f"start_date < DATE '{end}'")
        .select(
            "sensor_id",
            "location_id",
            "window_no",
            chunk_label(F.col("start_date")).alias("chunk"),
            "start_date",
            "end_date",
            F.expr("string(start_date) || 'T00:00:00Z' AS datetime_from"),
            F.expr("string(end_date) || 'T00:00:00Z' AS datetime_to"),
        )
    )


def validate_downloads(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Aggregate `read_pages` output to one row per download, with a `reason` if incomplete.

    A download is complete if pages 1 to n each appear once, all are readable, and only the last
    has fewer than `page_size` results.
    """
    is_partial = f"n_results < {page_size}"
    reason_sql = f"""CASE
        WHEN sum(n_unreadable) > 0 THEN 'unreadable_page'
        WHEN max(n_pages) > 1 OR min(page_no) <> 1 OR max(page_no) <> count(*)
            THEN 'missing_or_repeated_page'
        WHEN NOT bool_or({is_partial}) THEN 'no_last_page'
        WHEN min(page_no) FILTER (WHERE {is_partial}) < max(page_no) THEN 'pages_after_the_last' END"""
    return (
        pages.selectExpr(
            *DOWNLOAD_KEY, "page_no", "page_id", "reason", "size(results) n_results"
        )
        .distinct()
        .groupBy(*DOWNLOAD_KEY, "page_no")
        .agg(
            F.count("*").alias("n_pages"),
            F.count("reason").alias("n_unreadable"),
            F.sum("n_results").alias("n_results"),
        )
        .groupBy(*DOWNLOAD_KEY)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_pages", "n_unreadable", "n_results")
            ),
            F.expr(f"{reason_sql} AS reason"),
        )
    )


def get_latest_complete_downloads(downloads: DataFrame) -> DataFrame:
    """Return the latest complete download for each window, with its `chunk` label."""
    latest = latest_rows(downloads.where("reason IS NULL"), WINDOW_KEY, ["fetched_at"])
    chunk = chunk_label(to_utc_wall_clock("datetime_from"))
    return latest.select(*DOWNLOAD_KEY, "n_results", chunk.alias("chunk"))


def classify_downloads(downloads: DataFrame) -> DataFrame:
    """Classify each download as `used`, `superseded` or `incomplete`."""
    state_sql = """CASE
        WHEN reason IS NOT NULL THEN 'incomplete'
        WHEN is_used THEN 'used'
        ELSE 'superseded' END"""
    used = get_latest_complete_downloads(downloads).selectExpr(
        *DOWNLOAD_KEY, "true AS is_used"
    )
    flagged = downloads.join(used, list(DOWNLOAD_KEY), "left")
    return flagged.selectExpr("*", f"{state_sql} AS state").drop("reason", "is_used")


def incomplete_pages(pages: DataFrame, downloads: DataFrame) -> DataFrame:
    """Return the deduplicated pages of incomplete downloads, with each download's `reason`."""
    incomplete = downloads.where("reason IS NOT NULL").select(*DOWNLOAD_KEY, "reason")
    renamed = pages.withColumnRenamed("reason", "page_fault")
    return renamed.join(incomplete, list(DOWNLOAD_KEY)).dropDuplicates(
        [*DOWNLOAD_KEY, "page_id"]
    )


def get_download_pages(pages: DataFrame, downloads: DataFrame) -> DataFrame:
    """Return `sensor_id`, `chunk` and `results` for the deduplicated pages of `downloads`."""
    # Including the join key in the deduplication key avoids a second shuffle.
    deduped = pages.join(downloads, list(DOWNLOAD_KEY)).dropDuplicates(
        [*DOWNLOAD_KEY, "page_id"]
    )
    return deduped.select("sensor_id", "chunk", "results")


def extract_readings(pages: DataFrame) -> DataFrame:
    """Explode `get_download_pages` output into one row per reading."""
    return pages.selectExpr("sensor_id", "chunk", "inline(results)")


def get_latest_valid_documents(documents: DataFrame) -> DataFrame:
    """Return the latest valid `read_documents` row for each window.

    The output columns are `location_id`, `chunk` and `hours`.
    """
    valid = documents.where("reason IS NULL")
    latest = latest_rows(
        valid, ["location_id", "start_date"], ["fetched_at", "document_id"]
    )
    return latest.select(
        "location_id", chunk_label(F.col("start_date")).alias("chunk"), "hours"
    )


def extract_weather_hours(documents: DataFrame) -> DataFrame:
    """Explode `get_latest_valid_documents` output into hourly weather rows."""
    return documents.selectExpr("location_id", "chunk", "inline(hours)")


def backfill_plan(
    windows: DataFrame,
    stored_readings: DataFrame,
    stored_weather: DataFrame,
    downloads: DataFrame,
    documents: DataFrame,
) -> DataFrame:
    """Return the `build_monthly_windows` rows that need a backfill.

    A window needs one if its readings or weather are neither stored nor fully landed.
    """

    def add_exists_flag(
        df: DataFrame, lookup: DataFrame, keys: list[str], flag: str
    ) -> DataFrame:
        existing_keys = lookup.select(*keys).distinct().withColumn(flag, F.lit(True))
        return df.join(existing_keys, keys, "left")

    landed_readings = (
        downloads.withColumn("start", to_utc_wall_clock("datetime_from"))
        .selectExpr("*", "date(start) AS start_date")
        .where("reason IS NULL AND start = cast(start_date AS timestamp_ntz)")
    )
    landed_weather = documents.where("reason IS NULL")
    plan = add_exists_flag(
        windows, stored_readings, ["sensor_id", "chunk"], "readings_stored"
    )
    plan = add_exists_flag(
        plan, landed_readings, ["sensor_id", "start_date"], "readings_landed"
    )
    plan = add_exists_flag(
        plan, stored_weather, ["location_id", "chunk"], "weather_stored"
    )
    plan = add_exists_flag(
        plan, landed_weather, ["location_id", "start_date"], "weather_landed"
    )
    return plan.selectExpr(
        "sensor_id",
        "chunk",
        "location_id",
        "start_date",
        "end_date",
        "coalesce(readings_stored, readings_landed) IS NULL AS needs_readings",
        "coalesce(weather_stored, weather_landed) IS NULL AS needs_weather",
    ).where("needs_readings OR needs_weather")
