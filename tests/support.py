"""Helpers for building small inputs and comparing results. All names, codes and amounts are synthetic."""

from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmill.sources import staging
from starmill.sources.tables import Table
from starmill.statements import build_query

STAGING_TABLES = (
    staging.STG_ORDER,
    staging.STG_ORDER_DELTA,
    staging.ORDER_FILE_LINE,
    staging.STG_STORE,
    staging.STG_STORE_EXTRACT,
    staging.STG_STORE_REGION,
    staging.STORE_ALIAS,
)

# Simulate large inputs by disabling automatic broadcast joins and shuffle partition coalescing.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def order(order_no: str, **fields) -> dict:
    """Build a valid staging order row that references `store("S1")`."""
    return {
        "order_no": order_no,
        "ordered_at": "10/02/2023 02:10 PM",
        "integrated_at": "10/02/2023 03:00 PM",
        "store_code": "S1",
        "store_name": "Loja S1",
        "category_raw": "Ração",
        "discount_raw": "N",
        "channel_raw": "WhatsApp",
        "items_raw": "2",
        "value_raw": "R$ 100,00",
        "picked_on": "2023-10-03",
        "invoiced_on": "2023-10-05",
        "dispatched_on": "2023-10-08",
        "delivered_on": "2023-10-12",
        **fields,
    }


def make_change_message(delta_id: int, day: int, order_no: str, **fields) -> dict:
    """Build a change-feed message for an order, extracted on the given day of May 2024."""
    return {
        "delta_id": delta_id,
        "extracted_at": datetime(2024, 5, day),
        **order(order_no, **fields),
    }


def make_file_lines(*orders: dict) -> list[dict]:
    """Build the data lines of an export file for these orders, excluding the header."""
    return [
        {
            "line_id": n,
            "file_name": "a.csv",
            "line_no": n,
            "line_text": ";".join(row.values()),
        }
        for n, row in enumerate(orders, start=2)
    ]


def store(code: str, **fields) -> dict:
    return {
        "store_code": code,
        "store_name": f"Loja {code}",
        "population": "10.000",
        "sales_area": "200",
        **fields,
    }


def make_store_region_row(
    store_code: str | None, region_code: str | None, weight: str | None = "1", **fields
) -> dict:
    return {
        "store_code": store_code,
        "region_code": region_code,
        "weight": weight,
        "households": "1.000",
        **fields,
    }


def write_rows(path: Path, table: Table, rows) -> None:
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in table.columns.items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_staging(folder: Path, **rows_by_table) -> str:
    """Write every staging table to `folder`. Omitted tables are written empty."""
    for table in STAGING_TABLES:
        write_rows(
            folder / f"{table.name}.parquet", table, rows_by_table.pop(table.name, [])
        )
    assert not rows_by_table
    return str(folder)


def create_df(spark, schema: str, rows) -> DataFrame:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as hashable tuples, rounding floats to nine significant digits."""

    def normalize_value(value):
        if isinstance(value, float):
            return float(f"{value:.9g}")
        return tuple(value) if isinstance(value, list) else value

    table = data if isinstance(data, pa.Table) else data.toArrow()
    return [
        tuple(map(normalize_value, row.values()))
        for row in table.select(columns or table.column_names).to_pylist()
    ]


def bag(data: DataFrame | pa.Table, *columns: str) -> Counter:
    return Counter(collect_tuples(data, *columns))


def run_sql(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in STAGING_TABLES:
            connection.read_parquet(f"{folder}/{table.name}.parquet").create_view(
                table.name
            )
        return connection.sql(sql).to_arrow_table()


@cache
def stated(folder: str, name: str) -> pa.Table:
    """Return the result of the named reference SQL query on the staging tables in `folder`."""
    return run_sql(folder, build_query(name))


def assert_results_equal(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, column types and rows match, ignoring row order."""

    def get_column_types(table: pa.Table) -> list:
        return [
            (field.name, getattr(field.type, "value_type", field.type))
            for field in table.schema
        ]

    actual = actual if isinstance(actual, pa.Table) else actual.toArrow()
    assert get_column_types(actual) == get_column_types(expected)
    assert bag(actual) == bag(expected)


def get_executed_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan, one operator per line."""
    df.collect()
    lines, skip_depth = [], None
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if skip_depth is not None and depth >= skip_depth:
            continue
        skip_depth = depth if "== Initial Plan ==" in line else None
        lines.append(line)
    return "\n".join(lines)


def list_parquet_files(folder: Path) -> set[Path]:
    return {path for path in folder.rglob("*.parquet") if path.is_file()}


def read_folder_contents(folder: Path) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in folder.rglob("*") if path.is_file()}


class Crash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def crash_on(monkeypatch, owner, method: str, call_no: int = 1):
    """Patch a method to raise `Crash` instead of running on call number `call_no`."""
    original, calls = getattr(owner, method), []

    def crashing_wrapper(*args, **kwargs):
        calls.append(args)
        if len(calls) == call_no:
            raise Crash
        return original(*args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(owner, method, crashing_wrapper)
        yield
    assert len(calls) >= call_no
