"""Reference implementations of the built-in queries in plain DuckDB SQL over the input tables.

Each ``<query>.sql`` defines the expected result of the query with that name and is not tuned for scale.
The tests compare the two implementations. The files may reference the CTEs in ``_shared.sql``.
"""

from importlib.resources import files


def duckdb_sql(query_name: str) -> str:
    """Return the full SQL statement for a query. It expects the input tables to be registered as views."""
    sql_dir = files(__name__)
    shared_ctes, body = (
        sql_dir.joinpath(f"{name}.sql").read_text(encoding="utf-8")
        for name in ("_shared", query_name)
    )
    return f"{shared_ctes}SELECT * FROM (\n{body})"


def queries_with_sql() -> list[str]:
    file_names = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql")
        for name in file_names
        if name.endswith(".sql") and not name.startswith("_")
    )
