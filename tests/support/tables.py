"""Helpers for building small input tables. All customers, scores and files are synthetic."""

import csv
import io
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from stayscore.columns import CATEGORICAL_COLUMNS, RECORD_TYPES
from stayscore.sources.tables import FEED_TYPES

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(9,2)": pa.decimal128(9, 2),
    "decimal(9,6)": pa.decimal128(9, 6),
}

SCHEMAS = FEED_TYPES | {
    "subscribers": RECORD_TYPES,
    "plan_accounts": {
        "account_id": "bigint",
        "contract": "string",
        "payment_method": "string",
        "tenure": "bigint",
        "monthly_charges": "double",
        "total_charges": "double",
        "churn": "string",
    },
    "markets": {"market_id": "bigint", "market_name": "string", "territory": "string"},
    "model_registry": {
        "model_id": "bigint",
        "model_name": "string",
        "model_kind": "string",
    },
    "scorecards": {
        "scorecard_id": "bigint",
        "scorecard_name": "string",
        "intercept": "decimal(9,6)",
        "total_charges_fill": "decimal(9,2)",
    },
    "scorecard_terms": {
        "scorecard_id": "bigint",
        "feature": "string",
        "category": "string",
        "weight": "decimal(9,6)",
    },
}

HEADER = ",".join(RECORD_TYPES)


def at(hours: float) -> datetime:
    """Return the timestamp the given number of hours after the start of 2025."""
    return datetime(2025, 1, 1) + timedelta(hours=hours)


def customer(customer_id: int, **changed) -> dict:
    """Build a customer record with default values, overridden by ``changed``."""
    return {
        "customer_id": customer_id,
        "market_id": 1,
        **dict.fromkeys(CATEGORICAL_COLUMNS, "No"),
        "tenure": 12,
        "monthly_charges": 50.0,
        "total_charges": "600.00",
        "churn": "No",
        "notes": None,
    } | changed


def update(
    update_id: int, customer_id: int, hours: float, operation: str = "upsert", **changed
) -> dict:
    """Build a change feed row."""
    record = (
        {"customer_id": customer_id}
        if operation == "delete"
        else customer(customer_id, **changed)
    )
    timestamps = {"changed_at": at(hours), "received_at": at(hours)}
    return {"update_id": update_id, "change_kind": operation, **timestamps, **record}


def score(
    score_id: int,
    probability: float | None,
    churn: str | None = "No",
    customer_id: int | None = 1,
    model_id: int = 1,
    hours: float = 0,
) -> dict:
    """Build a score log row."""
    ids = {"score_id": score_id, "customer_id": customer_id, "model_id": model_id}
    timestamps = {"scored_at": at(hours), "logged_at": at(hours)}
    return {**ids, **timestamps, "probability": probability, "churn": churn}


def csv_line(values: Iterable, quoting: int = csv.QUOTE_MINIMAL) -> str:
    """Format values as a CSV line without a line terminator."""
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(values)
    return buffer.getvalue()


def arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named table's schema, filling missing columns with nulls."""
    schema = pa.schema(
        {column: _ARROW_TYPES[data_type] for column, data_type in SCHEMAS[name].items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Append one Parquet file to each named table and return the data directory."""
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            arrow_table(name, rows),
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(data_dir)
