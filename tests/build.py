"""Helpers for building small test inputs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from junctura.sources.tables import SCHEMAS, table_path


def arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql(
            f"CREATE TABLE shape ({schema.replace('timestamp_ntz', 'timestamp')})"
        )
        arrow_schema = pa.table(connection.table("shape")).schema
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` is a DDL string or the name of an input table."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[tuple]]) -> str:
    for name, rows in tables.items():
        pq.write_table(
            arrow_table(SCHEMAS[name], rows), table_path(str(data_dir), name)
        )
    return str(data_dir)


def write_lines(path: Path, lines: Iterable[str], end: str = "\n") -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + end for line in lines).encode())
    return str(path)


def read_part_lines(output_dir: str | Path) -> list[str]:
    """Read all lines from a directory's part files, in filename order."""
    part_files = sorted(Path(output_dir).glob("part-*"))
    return [
        line for part_file in part_files for line in part_file.read_text().splitlines()
    ]


def reading(seq: int, device=1, hour=0, volume=1, day=(2025, 2, 3), **others) -> tuple:
    """Build a ``sensor_readings`` row."""
    row = {
        "seq": seq,
        "sent_at": datetime(2025, 2, 3, 12),
        "record_id": f"r{seq}",
        "device_id": device,
        "read_date": None,
        "intersection_name": "A / B",
        "direction": "NORTHBOUND",
        "movement": "THRU",
        "heavy_vehicle": False,
    }
    return (*(row | others).values(), volume, *day, hour)
