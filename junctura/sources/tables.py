"""Input table schemas and helpers for reading the tables from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "edge_lines": "dataset string, file_date date, line_text string",
    "run_lines": """
        dataset string, engine_name string, run_stamp string, file_name string,
        line_text string""",
    "export_lines": "file_name string, line_no bigint, line_text string",
    "export_rows": """
        row_no bigint, record_id string, device_id string, read_date string,
        intersection_name string, direction string, movement string, heavy_vehicle string,
        volume string, read_year string, read_month string, read_day string, read_hour string""",
    "traffic_messages": "seq bigint, sent_at timestamp_ntz, msg_key string, payload string",
    "sensor_readings": """
        seq bigint, sent_at timestamp_ntz, record_id string, device_id bigint,
        read_date timestamp_ntz, intersection_name string, direction string, movement string,
        heavy_vehicle boolean, volume int, read_year int, read_month int, read_day int,
        read_hour int""",
    "stored_hourly": """
        metric_date date, metric_hour int, device_id bigint, intersection_name string,
        total_hourly_volume bigint, record_count bigint, average_per_record decimal(10,2),
        created_at timestamp_ntz""",
    "stored_daily_peaks": """
        metric_date date, peak_hour int, peak_hour_volume bigint, peak_sensor_id bigint,
        peak_sensor_volume bigint, total_daily_volume bigint, active_sensors_count bigint,
        created_at timestamp_ntz""",
    "stored_availability": """
        metric_date date, device_id bigint, intersection_name string, expected_hours int,
        actual_hours int, availability_percentage decimal(5,2), status string,
        first_seen_hour int, last_seen_hour int, created_at timestamp_ntz""",
    "social_users": """
        user_id bigint, user_name string, city string, dob date, age int, home_location string,
        join_date date""",
    "social_links": "rel_id bigint, src_id bigint, dst_id bigint, rel_type string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``data_dir/name.parquet`` (a file or directory) with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
