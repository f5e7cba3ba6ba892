"""Queries over the camera feed tables: ``export_lines``, ``export_rows``, ``traffic_messages``."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from junctura.jobs import camera_export
from junctura.operators.traffic import exports, messages
from junctura.sources.camera_csv import CAMERA_FIELDS
from junctura.sources.scratch import scratch_path
from junctura.sources.tables import read_table

# Fixed run timestamp that keeps the results of the named queries reproducible.
RUN_TIME = datetime(2025, 4, 1)


def _trim_sql(column: str) -> str:
    return rf"regexp_replace({column}, '^[\t-\r ]+|[\t-\r ]+$', '', 'g')"


def _parse_digits_sql(column: str) -> str:
    return (
        f"coalesce(TRY_CAST(regexp_replace({column}, '[^0-9]', '', 'g') AS BIGINT), 0)"
    )


def _json_integer_sql(key: str, default: object) -> str:
    return f"""CASE WHEN NOT json_exists(body, '$."{key}"') THEN {default}
        WHEN json_type(body, '$."{key}"') IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST(body ->> '$."{key}"' AS BIGINT) END"""


_CELL = '("(?:[^"]|"")*"|[^,"]*)'
_RECORD = f"^{','.join([_CELL] * len(CAMERA_FIELDS))}$"
_UNQUOTED_FIELDS = ", ".join(
    f"""nullif(CASE WHEN cells.{field} LIKE '"%' THEN replace(cells.{field}[2:-2], '""', '"')
        ELSE cells.{field} END, '') AS {field}"""
    for field in CAMERA_FIELDS
)

_CLEANED = rf"""timed AS (
    SELECT *, {_trim_sql("read_date")} AS time_text,
           CASE WHEN regexp_matches(time_text, '^0000|/0000') THEN NULL
                WHEN regexp_full_match(time_text, '\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d') THEN 'iso'
                WHEN regexp_full_match(time_text, '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d')
                    THEN 'iso_space'
                WHEN regexp_full_match(time_text, '\d{{4}}-\d\d-\d\d') THEN 'date_only'
                WHEN regexp_full_match(time_text, '\d\d/\d\d/\d{{4}} \d\d:\d\d:\d\d [AP]M')
                    THEN 'month_first' END AS time_form,
           CASE WHEN time_form IS NOT NULL THEN try_strptime(time_text,
               ['%Y-%m-%dT%H:%M:%S', '%Y-%m-%d %H:%M:%S', '%Y-%m-%d', '%m/%d/%Y %I:%M:%S %p'])
           END AS parsed_time
    FROM records
), cleaned AS (
    SELECT * EXCLUDE (time_text, time_form, parsed_time) REPLACE (
        coalesce({_trim_sql("record_id")}, 'UNKNOWN') AS record_id,
        {_parse_digits_sql("device_id")} AS device_id,
        coalesce(parsed_time, TIMESTAMP '{RUN_TIME}') AS read_date,
        coalesce({_trim_sql("intersection_name")}, 'UNKNOWN') AS intersection_name,
        coalesce({_trim_sql("direction")}, 'UNKNOWN') AS direction,
        coalesce({_trim_sql("movement")}, 'UNKNOWN') AS movement,
        coalesce(lower({_trim_sql("heavy_vehicle")}) IN ('true', '1', 'yes', 't'), false)
            AS heavy_vehicle,
        {_parse_digits_sql("read_year")} AS read_year)
    FROM timed
)"""

WITH_CLEANED_ROWS = f"WITH records AS (SELECT * FROM export_rows), {_CLEANED}"

WITH_CLEANED_LINES = f"""
WITH records AS (
    SELECT * FROM (
        SELECT file_name, line_no, {_UNQUOTED_FIELDS}
        FROM (SELECT *, regexp_extract(line_text, '{_RECORD}', {list(CAMERA_FIELDS)}) AS cells
              FROM export_lines WHERE regexp_full_match(line_text, '{_RECORD}')))
    WHERE record_id IS DISTINCT FROM 'Record ID'
), {_CLEANED}"""

WITH_DECODED = f"""
WITH bodies AS (
    SELECT *, CASE WHEN json_type(TRY_CAST(payload AS JSON)) = 'OBJECT'
                   THEN TRY_CAST(payload AS JSON) END AS body
    FROM traffic_messages
), fields AS (
    SELECT *, {_json_integer_sql("Year", 2024)} AS y, {_json_integer_sql("Month", 1)} AS m,
           {_json_integer_sql("Day", 1)} AS d,
           TRY_CAST({_json_integer_sql("Hour", 0)} AS INT) AS metric_hour,
           {_json_integer_sql("ATD Device ID", "NULL")} AS device_id,
           CASE WHEN json_type(body, '$."Intersection Name"') = 'VARCHAR'
                THEN body ->> '$."Intersection Name"' ELSE 'UNKNOWN' END AS intersection_name,
           CASE WHEN NOT json_exists(body, '$.Volume') THEN 0
                WHEN json_type(body, '$.Volume') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                     OR regexp_full_match(body ->> '$.Volume', '[+-]?[0-9]+')
                THEN TRY_CAST(trunc(TRY_CAST(body ->> '$.Volume' AS DOUBLE)) AS INT) END AS volume
    FROM bodies
), decoded AS (
    SELECT *, CASE WHEN y BETWEEN 1 AND 9999 THEN try(make_date(y, m, d)) END AS metric_date,
           CASE WHEN body IS NULL THEN 'bad_json'
                WHEN metric_date IS NULL THEN 'bad_date'
                WHEN coalesce(metric_hour, -1) NOT BETWEEN 0 AND 23 THEN 'bad_hour'
                WHEN volume IS NULL THEN 'bad_volume'
                WHEN device_id IS NULL THEN 'bad_device' END AS reason
    FROM fields
)"""


def camera_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse exported CSV lines into twelve string columns, quarantining malformed lines."""
    lines = read_table(spark, data_dir, "export_lines")
    return camera_export.scan_export(lines, scratch_path(spark, "malformed-lines"))


CAMERA_CSV_SCAN_SQL = f"{WITH_CLEANED_LINES} SELECT * FROM records"


def camera_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed lines of an export so that the data owner can fix them."""
    return exports.malformed(
        exports.split_lines(read_table(spark, data_dir, "export_lines"))
    )


CAMERA_CSV_REJECTS_SQL = f"""
SELECT file_name, line_no,
       CASE WHEN regexp_full_match(line_text, '{_CELL}(,{_CELL})*') THEN 'wrong_field_count'
            ELSE 'broken_quoting' END AS reason,
       line_text
FROM export_lines
WHERE line_text <> '' AND NOT regexp_full_match(line_text, '{_RECORD}')
  AND NOT regexp_matches(line_text, '^(Record ID|"Record ID")(,|$)')"""


def camera_records_clean(
    spark: SparkSession, data_dir: str, ingest_time: datetime = RUN_TIME
) -> DataFrame:
    """Clean the string, integer, boolean and date columns of exported records."""
    return exports.clean_records(
        read_table(spark, data_dir, "export_rows"), ingest_time
    )


CAMERA_RECORDS_CLEAN_SQL = f"{WITH_CLEANED_ROWS} SELECT * FROM cleaned"


def camera_read_date_parse(
    spark: SparkSession, data_dir: str, ingest_time: datetime = RUN_TIME
) -> DataFrame:
    """Parse mixed-format read dates, flagging those that fall back to ``ingest_time``."""
    rows = read_table(spark, data_dir, "export_rows")
    parsed = exports.with_read_time(rows, ingest_time, "date_form")
    return parsed.selectExpr("row_no", "date_form", "read_date AS read_ts")


CAMERA_READ_DATE_PARSE_SQL = f"""{WITH_CLEANED_ROWS}
SELECT row_no,
       CASE WHEN read_date IS NULL THEN 'missing'
            WHEN parsed_time IS NULL THEN 'unreadable'
            ELSE time_form END AS date_form,
       coalesce(parsed_time, TIMESTAMP '{RUN_TIME}') AS read_ts
FROM timed"""


def camera_column_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the cleaned device IDs and years of an export before it is published."""
    rows = read_table(spark, data_dir, "export_rows").select("device_id", "read_year")
    return exports.column_ranges(exports.clean_records(rows, RUN_TIME), *rows.columns)


CAMERA_COLUMN_RANGES_SQL = f"""{WITH_CLEANED_ROWS}
SELECT 'device_id' AS column_name, min(device_id) AS min_value, max(device_id) AS max_value,
       count(*) FILTER (device_id = 0) AS zero_rows, count(*) AS row_count FROM cleaned
UNION ALL
SELECT 'read_year', min(read_year), max(read_year), count(*) FILTER (read_year = 0), count(*)
FROM cleaned"""


def camera_first_records(
    spark: SparkSession, data_dir: str, limit: int = 50_000
) -> DataFrame:
    """Return the first ``limit`` records of an export, in file order, for a partial load."""
    return exports.first_records(read_table(spark, data_dir, "export_rows"), limit)


CAMERA_FIRST_RECORDS_SQL = """
SELECT row_no, row_number() OVER (ORDER BY row_no) AS record_no, * EXCLUDE (row_no)
FROM export_rows QUALIFY record_no <= 50000"""


def camera_publish_batches(
    spark: SparkSession, data_dir: str, size: int = 50, interval_s: int = 5
) -> DataFrame:
    """Split a full export into ordered batches and compute their publish schedule."""
    return exports.publish_batches(
        read_table(spark, data_dir, "export_rows"), size, interval_s
    )


CAMERA_PUBLISH_BATCHES_SQL = """
SELECT batch_no, count(*)::INT AS records, min(row_no) AS first_row_no,
       max(row_no) AS last_row_no, (batch_no - 1) * 5 AS planned_offset_s,
       100 * sum(count(*)) OVER (ORDER BY batch_no) / sum(count(*)) OVER () AS progress_pct
FROM (SELECT row_no, (row_number() OVER (ORDER BY row_no) + 49) // 50 AS batch_no FROM export_rows)
GROUP BY batch_no"""


def message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode JSON messages into typed readings, applying defaults for missing fields."""
    decoded = messages.decode_messages(read_table(spark, data_dir, "traffic_messages"))
    return messages.accepted(messages.allow_unknown_devices(decoded)).drop(
        "sent_at", "msg_key"
    )


MESSAGE_DECODE_SQL = f"""{WITH_DECODED}
SELECT seq, metric_date, metric_hour, coalesce(device_id::VARCHAR, 'unknown') AS device_id,
       intersection_name, volume
FROM decoded WHERE reason IS NULL OR reason = 'bad_device'"""


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages that are invalid for the metric tables, with a rejection reason."""
    topic_messages = read_table(spark, data_dir, "traffic_messages")
    return camera_export.quarantine_messages(
        topic_messages, scratch_path(spark, "quarantine")
    )


MESSAGE_QUARANTINE_SQL = f"""{WITH_DECODED}
SELECT seq, reason, payload FROM decoded WHERE reason IS NOT NULL"""


def camera_event_time_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the event time from ``read_date`` when the year, month, day or hour is invalid."""
    return exports.recover_event_time(read_table(spark, data_dir, "export_rows"))


CAMERA_EVENT_TIME_RECOVERY_SQL = rf"""
WITH cells AS (
    SELECT row_no, {_trim_sql("read_date")} AS text, {_parse_digits_sql("read_year")} AS y,
           TRY_CAST(regexp_extract(COLUMNS('read_month|read_day|read_hour'),
                                   '^[\t-\r ]*([+-]?[0-9]+)[\t-\r ]*$', 1) AS INT)
    FROM export_rows
), parts AS (
    SELECT *, regexp_extract(
        if(text LIKE '%M',
           regexp_replace(' ' || text, '^ (\d+)/(\d+)/(\d+) (0?[1-9]|1[0-2])(:.*) [AP]M$',
                          '\3-\1-\2 \4\5'), text),
        '^(\d{{4}})-(\d\d?)-(\d\d?)[T ]([01]?\d|2[0-3])(:[0-5]\d(?::[0-5]\d(?:\.\d{{1,6}})?)?)$',
        ['y', 'm', 'd', 'h', 'rest']) AS part
    FROM cells
), timed AS (
    SELECT *, CASE WHEN part.y > '0000' THEN try(
               make_date(part.y::INT, part.m::INT, part.d::INT) + (
               if(text LIKE '%M', part.h::INT % 12 + 12 * (text LIKE '%PM')::INT, part.h::INT)
               || part.rest)::TIME) END AS read_ts,
           CASE WHEN y BETWEEN 1 AND 9999 AND read_hour BETWEEN 0 AND 23
                THEN try(make_date(y, read_month, read_day)) + to_hours(read_hour) END AS own
    FROM parts
)
SELECT row_no, read_ts,
       CASE WHEN own IS NOT NULL THEN 'fields' WHEN read_ts IS NOT NULL THEN 'read_date'
            ELSE 'none' END AS time_source,
       coalesce(own, read_ts)::DATE AS metric_date, hour(coalesce(own, read_ts))::INT AS metric_hour
FROM timed"""
