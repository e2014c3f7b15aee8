"""Compare a job's output with its reference SQL, run by DuckDB on the same files."""

import math
from functools import cache
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tillbook.catalog import iter_job_modules


@cache
def statements() -> dict[str, str]:
    """Return the constants of all `_sql` modules, keyed by lowercased name to match job names."""
    queries = {}
    for module in iter_job_modules():
        if module.__name__.endswith("_sql"):
            queries |= {
                name.lower(): sql
                for name, sql in vars(module).items()
                if name.isupper()
            }
    return queries


def connect(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-process database with a view for each table in `data_dir`."""
    conn = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        conn.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return conn


def fetch(data_dir: Path | str, sql: str) -> list[tuple]:
    """Run a query against the tables in `data_dir` and return its rows."""
    with connect(data_dir) as conn:
        return conn.sql(sql).fetchall()


def assert_matches(actual_df: DataFrame, sql: str, data_dir: Path | str) -> int:
    """Assert that the schema and rows match `sql`, ignoring row order, and return the row count.

    Doubles may differ from the ninth significant digit on.
    """
    with connect(data_dir) as conn:
        conn.register("arrow_rows", actual_df.toArrow())
        conn.sql("CREATE TABLE actual AS FROM arrow_rows")
        conn.sql(f"CREATE TABLE expected AS {sql}")
        schema = _get_schema(conn, "actual")
        assert schema == _get_schema(conn, "expected")
        if any(dtype == "DOUBLE" for _, dtype in schema):
            _assert_close(conn, schema)
        else:
            extra = conn.sql("FROM actual EXCEPT ALL FROM expected LIMIT 3").fetchall()
            missing = conn.sql(
                "FROM expected EXCEPT ALL FROM actual LIMIT 3"
            ).fetchall()
            assert not extra and not missing, f"extra: {extra}\nmissing: {missing}"
        return conn.sql("SELECT count(*) FROM actual").fetchall()[0][0]


def _get_schema(conn: duckdb.DuckDBPyConnection, table: str) -> list[tuple[str, str]]:
    return [row[:2] for row in conn.sql(f"DESCRIBE {table}").fetchall()]


def _assert_close(
    conn: duckdb.DuckDBPyConnection, schema: list[tuple[str, str]]
) -> None:
    doubles_last = sorted(schema, key=lambda column: column[1] == "DOUBLE")
    order_by = ", ".join(f'"{name}"' for name, _ in doubles_last)
    actual = conn.sql(f"FROM actual ORDER BY {order_by}").fetchall()
    expected = conn.sql(f"FROM expected ORDER BY {order_by}").fetchall()
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"
    for left, right in zip(actual, expected):
        assert all(map(_is_close, left, right)), f"{left} is not {right}"


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-13)
    return left == right
