"""Parse raw JSON responses from the measurement and weather APIs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.schemas import WEATHER_VALUES_DDL

# The weather API's array fields for the seven weather values, in column order.
WEATHER_ARRAY_FIELDS = (
    "temperature_2m",
    "relative_humidity_2m",
    "surface_pressure",
    "wind_speed_10m",
    "wind_direction_10m",
    "precipitation",
    "cloud_cover",
)


@dataclass(frozen=True)
class _PayloadSchema:
    """Payload DDL with `{text}` in place of the string type, and SQL collecting those strings."""

    fields: str
    texts: str


_PAGE_SCHEMA = _PayloadSchema(
    "results array<struct<value double,"
    " period struct<datetimeFrom struct<utc {text}, local {text}>>>>",
    "concat({body}.results.period.datetimeFrom.utc, {body}.results.period.datetimeFrom.local)",
)
_DOCUMENT_SCHEMA = _PayloadSchema(
    "hourly struct<time array<{text}>, "
    + ", ".join(f"{name} array<double>" for name in WEATHER_ARRAY_FIELDS)
    + ">",
    "{body}.hourly.time",
)

_JSON_LIKE_PATTERN = r"\A(?:[\[{]|(?:true|false|[-+.\dEe]++)\z)"


def _parse_payload_sql(schema: _PayloadSchema, text_type: str) -> str:
    """Build SQL that parses the payload as an array element between two sentinels.

    Spark stops after one JSON value, so trailing content would otherwise go undetected. The
    sentinels contain the payload's digest, so a payload that escapes the array cannot forge them.
    """
    fields = schema.fields.format(text=text_type)
    sentinel = """'{"_seal":"', _digest, '"}'"""
    return f"""from_json(
        concat('{{"values":[', {sentinel}, ',', payload, ',', {sentinel}, ']}}'),
        'values array<struct<{fields}, _seal string>>, rest string',
        map('columnNameOfCorruptRecord', 'rest',
            'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'))"""


def _read_payloads(responses: DataFrame, schema: _PayloadSchema) -> DataFrame:
    """Add the parsed payload as `body`, and a rejection `reason` for invalid responses."""
    # JSON compresses well, so even a few small files can be expensive to parse.
    parallelism = responses.sparkSession.sparkContext.defaultParallelism
    if 0 < len(responses.inputFiles()) < parallelism // 2:
        responses = responses.repartition(parallelism)

    # Spark coerces any value into a string field, so reparse ambiguous ones to check their type.
    strings_sql = schema.texts.format(body="get(_parsed.values, 1)")
    variants_sql = schema.texts.format(
        body=f"get({_parse_payload_sql(schema, 'variant')}.values, 1)"
    )
    reason_sql = f"""CASE
        WHEN http_status IS DISTINCT FROM 200 THEN 'failed_request'
        WHEN _parsed.rest IS NOT NULL OR size(_parsed.values) <> 3
            OR get(_parsed.values, 0)._seal IS DISTINCT FROM _digest
            OR get(_parsed.values, 2)._seal IS DISTINCT FROM _digest
            OR get(_parsed.values, 1) IS NULL THEN 'malformed_payload'
        WHEN coalesce(exists({strings_sql}, text -> text RLIKE r'{_JSON_LIKE_PATTERN}'), false)
            AND exists({variants_sql}, text -> schema_of_variant(text) NOT IN ('STRING', 'VOID'))
            THEN 'malformed_payload' END"""
    # The generator blocks predicate pushdown, so each payload is parsed only once.
    return (
        responses.selectExpr("*", "sha2(payload, 256) AS _digest")
        .selectExpr(
            "*", f"explode(array({_parse_payload_sql(schema, 'string')})) AS _parsed"
        )
        .selectExpr("*", "get(_parsed.values, 1) AS body", f"{reason_sql} AS reason")
        .drop("_parsed", "_digest")
    )


def _drop_valid_payloads(parsed: DataFrame) -> DataFrame:
    return parsed.withColumn(
        "payload", F.expr("if(reason IS NULL, NULL, payload)")
    ).drop("body")


def read_pages(pages: DataFrame) -> DataFrame:
    """Parse measurement pages into `results`. Invalid pages keep their payload and get a `reason`.

    Each result holds the raw `datetime_utc`, `datetime_local` and `pm25` values. The array is
    empty if the page is invalid or has no results.
    """
    flatten_sql = """transform(body.results, result -> struct(
        result.period.datetimeFrom.utc AS datetime_utc,
        result.period.datetimeFrom.local AS datetime_local,
        result.value AS pm25))"""
    results = F.expr(f"coalesce(if(reason IS NULL, {flatten_sql}, NULL), array())")
    return _drop_valid_payloads(
        _read_payloads(pages, _PAGE_SCHEMA).withColumn("results", results)
    )


def read_documents(documents: DataFrame) -> DataFrame:
    """Parse weather documents into `hours`. Invalid ones keep their payload and get a `reason`.

    A valid document is parseable and has all eight arrays with equal lengths. Each hour holds the
    raw `datetime_local` and the weather values.
    """
    array_cols = [f"body.hourly.{name}" for name in ("time", *WEATHER_ARRAY_FIELDS)]
    sizes_sql = ", ".join(f"size({name})" for name in array_cols)
    reason_sql = f"""CASE
        WHEN reason IS NOT NULL THEN reason
        WHEN {" OR ".join(f"{name} IS NULL" for name in array_cols)} THEN 'missing_list'
        WHEN least({sizes_sql}) < greatest({sizes_sql}) THEN 'unequal_lists' END"""
    hour_type = f"struct<datetime_local string, {WEATHER_VALUES_DDL}>"
    hours_sql = f"cast(arrays_zip({', '.join(array_cols)}) AS array<{hour_type}>)"
    new_cols = {"reason": F.expr(reason_sql), "hours": F.expr(hours_sql)}
    return _drop_valid_payloads(
        _read_payloads(documents, _DOCUMENT_SCHEMA).withColumns(new_cols)
    )


def get_rejected_responses(parsed: DataFrame) -> DataFrame:
    """Return the distinct raw pages or documents that have a rejection `reason`."""
    return parsed.where("reason IS NOT NULL").drop("results", "hours").distinct()
