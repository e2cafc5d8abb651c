"""DuckDB reference statements in `sql/`, which define the results of the exact queries independently of Spark."""

from __future__ import annotations

from importlib.resources import files

_SQL_FOLDER = files("skyledger.queries") / "sql"
_DEPENDENCY_PREFIX = "-- uses:"


def list_statement_names() -> list[str]:
    """Return the sorted names of all statements, covering both queries and their shared dependencies."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in _SQL_FOLDER.iterdir()
        if file.name.endswith(".sql")
    )


def statement(name: str) -> str:
    """Build the named SQL statement, which reads from views named after the input tables.

    If a file's first line is `-- uses: a, b`, those statements are included as common table expressions.
    """
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in ctes:
            sql = (_SQL_FOLDER / f"{cte_name}.sql").read_text(encoding="utf-8")
            if sql.startswith(_DEPENDENCY_PREFIX):
                for dependency in (
                    sql.splitlines()[0].removeprefix(_DEPENDENCY_PREFIX).split(",")
                ):
                    add_cte(dependency.strip())
            ctes[cte_name] = sql

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
