"""Helpers for building small test tables."""

import json
import os
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfline.schema import TABLE_SCHEMAS


def day(day_number: float) -> datetime:
    """Return the timestamp for a day number, where day 1 is 2025-11-01."""
    return datetime(2025, 10, 31) + timedelta(days=day_number)


def as_arrow(table: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named table's schema, filling missing columns with null."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table]))
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(as_arrow(name, rows), folder / f"{name}.parquet")
    return str(folder)


def write_files(
    folder: Path, files: dict[str, str], modified_at: datetime | None = None
) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, text in files.items():
        (folder / name).write_text(text, encoding="utf-8")
        if modified_at:
            os.utime(folder / name, (modified_at.timestamp(),) * 2)
    return str(folder)


def make_crawl_json(**prices: int) -> str:
    """Build the JSON for a crawl file with one record per product name."""
    return json.dumps(
        [{"Tên sản phẩm": name, "Giá": f"{n}đ"} for name, n in prices.items()]
    )


def read_rows(folder, table: str) -> list[dict]:
    return pq.read_table(Path(folder) / f"{table}.parquet").to_pylist()


def make_staged_row(
    row_id: int, name: str | None, price=100, on: float | None = 1, **overrides
) -> dict:
    """Build a ``stg_products`` row."""
    return {
        "row_id": row_id,
        "product_name": name,
        "sale_price_vnd": None if price is None else Decimal(price),
        "source": "Shop",
        "brand": "Other",
        "category": "Smartphone",
        "crawled_at": None if on is None else day(on),
        **overrides,
    }


def version(
    product_id: int,
    name: str,
    version_number: int,
    start,
    end=None,
    price=100,
    **overrides,
) -> dict:
    """Build a ``dim_product`` row, marked as current unless ``end`` is given."""
    return make_staged_row(0, name, price, start) | {
        "product_id": product_id,
        "version_no": version_number,
        "effective_start": day(start),
        "effective_end": end and day(end),
        "is_current": end is None,
        **overrides,
    }


def run(
    etl_id: int, process_id: int, target: str | None, status="success", **overrides
) -> dict:
    """Build an ``etl_log`` row. Higher IDs get later start and end times."""
    return {
        "etl_id": etl_id,
        "batch_id": "batch_1",
        "process_id": process_id,
        "target_table": target,
        "records_inserted": 1,
        "status": status,
        "start_time": day(etl_id),
        "end_time": day(etl_id + 0.5),
        **overrides,
    }


def values(df, *columns: str) -> list:
    """Collect the given columns as a sorted list of tuples, or of scalars for a single column."""
    rows = sorted(
        (tuple(row) for row in df.select(*columns).collect()), key=_nulls_first_key
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def _nulls_first_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]
