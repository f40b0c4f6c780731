"""DuckDB SQL reference implementations of each job, used to independently validate the Spark results.

Each statement is a file in the ``sql`` directory next to its job. It references input tables by name
and declares dependencies on other statements in a first line of the form ``-- uses: a, b``.
"""

from importlib.resources import files

_SQL_DIRS = (
    files("retentia") / "plans" / "sql",
    files("retentia") / "streaming" / "sql",
)
_USES_DIRECTIVE = "-- uses:"


def list_statement_names() -> list[str]:
    """Return the names of all statements, including shared dependencies."""
    return sorted(
        entry.name.removesuffix(".sql")
        for sql_dir in _SQL_DIRS
        for entry in sql_dir.iterdir()
    )


def build_statement(name: str) -> str:
    """Build a self-contained query for the named statement, with its dependencies prepended as CTEs."""
    ctes = ",\n".join(
        f"{dep} AS MATERIALIZED (\n{_read_statement(dep)})"
        for dep in _resolve_dependencies(name)
    )
    return (
        f"WITH {ctes}\nSELECT * FROM (\n{_read_statement(name)})"
        if ctes
        else _read_statement(name)
    )


def _read_statement(name: str) -> str:
    for sql_dir in _SQL_DIRS:
        if (sql_dir / f"{name}.sql").is_file():
            return (sql_dir / f"{name}.sql").read_text(encoding="utf-8")
    raise KeyError(f"There is no SQL statement named {name}.")


def _resolve_dependencies(name: str) -> list[str]:
    first_line = _read_statement(name).partition("\n")[0]
    direct_deps = (
        first_line.removeprefix(_USES_DIRECTIVE).replace(",", " ").split()
        if first_line.startswith(_USES_DIRECTIVE)
        else []
    )
    return list(
        dict.fromkeys(
            dep
            for direct_dep in direct_deps
            for dep in (*_resolve_dependencies(direct_dep), direct_dep)
        )
    )
