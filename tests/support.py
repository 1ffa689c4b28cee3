"""Helpers for building small test inputs and comparing actual and expected results."""

import io
import json
import math
import os
from collections import defaultdict
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from spendlens import sql
from spendlens.sources.batches import AppendTable
from spendlens.sources.storage import Folder, create_small_dataframe
from spendlens.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

_DEFAULT_TRANSACTION = {
    "ledger_id": 1,
    "txn_date": "2025-01-06",
    "description": "SHOP",
    "amount": "10",
    "category": "Food",
    "spend_type": "Necessary",
    "account": None,
    "bank_ref": None,
}
_TRANSACTION_SCHEMA = (
    "txn_id bigint, ledger_id bigint, txn_date date, description string, amount decimal(18,2), "
    "category string, spend_type string, account string, bank_ref string"
)


class ReferenceDataset:
    """A directory of input tables, with expected job results computed by the reference SQL in DuckDB."""

    def __init__(self, folder):
        self.path = str(folder)
        self._db = duckdb.connect()
        for table in SCHEMAS:
            table_path = Path(folder) / f"{table}.parquet"
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            self._db.execute(f"CREATE VIEW {table} AS FROM '{files}'")

    def expected(self, name):
        """Return the rows of a reference query or an input table as dicts."""
        for table_name, query in (
            {} if name in SCHEMAS else sql.load_definitions(name)
        ).items():
            self._db.execute(f"CREATE TABLE IF NOT EXISTS {table_name} AS {query}")
        cursor = self._db.execute(f"FROM {name}")
        columns = [column[0] for column in cursor.description]
        return [dict(zip(columns, row)) for row in cursor.fetchall()]


def histories(dataset):
    """Return each ledger's expected monthly rows in chronological order, adding the next calendar month to each."""
    rows_by_ledger = defaultdict(list)
    for row in sorted(
        dataset.expected("build_monthly_table"), key=lambda row: row["year_month"]
    ):
        next_month = (row["year_month"] + timedelta(days=31)).replace(day=1)
        rows_by_ledger[row["ledger_id"]].append(row | {"following_month": next_month})
    return rows_by_ledger


def get_expected_training_data(dataset):
    """Return the expected training rows, joined with their monthly history columns and label month."""
    rows_by_key = {
        (r["ledger_id"], r["year_month"]): r
        for r in dataset.expected("build_forecast_dataset")
    }
    return [
        month
        | rows_by_key[ledger_id, month["year_month"]]
        | {
            "label_month": label_row["year_month"],
            "target_is_outlier": label_row["is_outlier_month"],
        }
        for ledger_id, months in histories(dataset).items()
        for month, label_row in zip(months[1:], months[2:])
    ]


def write_tables(folder, **tables):
    """Write all input tables from lists of dicts; omitted tables are written empty."""
    for name in SCHEMAS:
        append_input_file(folder, name, tables.get(name, []))
    return str(folder)


def append_input_file(folder, table_name, rows):
    """Append a Parquet file to an input table, with a later modification time than the existing files."""
    fields = [field.split() for field in SCHEMAS[table_name].split(",")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    table_dir = Path(folder) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    file_path = table_dir / f"part-{file_index}.parquet"
    pq.write_table(pa.Table.from_pylist(rows, schema), file_path)
    os.utime(file_path, (1_700_000_000 + file_index,) * 2)


def raw_rows(*overrides):
    """Build raw ledger rows by applying each override to a valid default row. IDs start at 1."""
    return [
        {
            "txn_id": txn_id,
            **_DEFAULT_TRANSACTION,
            "loaded_at": datetime(2025, 2, 1),
            **override,
        }
        for txn_id, override in enumerate(overrides, start=1)
    ]


def create_input_df(spark, table_name, rows):
    """Create a DataFrame from dicts using the schema of the given input table."""
    columns = [field.split()[0] for field in SCHEMAS[table_name].split(",")]
    return create_small_dataframe(
        spark, [[row.get(c) for c in columns] for row in rows], SCHEMAS[table_name]
    )


def transactions(spark, *overrides):
    """Create a DataFrame of clean, typed transactions, applying overrides as in ``raw_rows``."""
    rows = []
    for row in raw_rows(*overrides):
        row.pop("loaded_at")
        typed_fields = {
            "txn_date": date.fromisoformat(row["txn_date"]),
            "amount": Decimal(str(row["amount"])),
        }
        rows.append(list((row | typed_fields).values()))
    return create_small_dataframe(spark, rows, _TRANSACTION_SCHEMA)


def collect_as_dicts(df):
    """Collect a DataFrame as a list of dicts."""
    return df.toArrow().to_pylist()


def column(df, name, by="txn_id"):
    """Collect the values of column ``name``, sorted by column ``by``."""
    return [row[name] for row in sorted(collect_as_dicts(df), key=lambda row: row[by])]


def apply_column_function(spark, function, values, kind="string"):
    """Apply a column function to ``values`` and return the results in input order."""
    df = create_small_dataframe(spark, enumerate(values), f"place int, value {kind}")
    return column(df.withColumn("result", function(df.value)), "result", by="place")


def get_executed_plan(df):
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue().partition("== Initial Plan ==")[0]


def read_output_table(spark, path):
    """Read a job's output table, whether it was written in full or appended in batches."""
    if any(path.glob("batch=*")):
        return AppendTable(Folder(spark, path)).read()
    return Folder(spark, path.parent).read(path.name)


def read_latest_metrics(path):
    """Read the latest metrics that a job wrote to ``path``."""
    return json.loads(max(path.glob("v*/figures.json")).read_text())


def get_file_mtimes(folder):
    """Return the modification time of every file under ``folder``, keyed by path."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


@contextmanager
def stopping_at(table):
    """Inject a failure just before ``table`` is written, and assert that the enclosed job raises it."""
    original_write = Folder.write

    def write_or_fail(folder, name, *args, **options):
        if (folder / name).path.endswith(table):
            raise InterruptedError(table)
        return original_write(folder, name, *args, **options)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "write", write_or_fail)
        yield


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that columns and rows match, ignoring row order. Only floats may differ, within ``tolerance``."""
    actual, expected = (
        rows if isinstance(rows, list) else collect_as_dicts(rows)
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_non_float_sort_key),
        sorted(expected, key=_non_float_sort_key),
    ):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} instead of {list(expected_row)}"
        rows_match = all(
            _is_close(actual_row[name], expected_row[name], tolerance)
            for name in expected_row
        )
        assert rows_match, f"got {actual_row}\nnot {expected_row}"


def _non_float_sort_key(row):
    return repr([value for value in row.values() if not isinstance(value, float)])


def _is_close(actual, expected, tolerance):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return type(actual) is type(expected) and actual == expected
