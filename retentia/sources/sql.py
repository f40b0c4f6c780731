"""Ad-hoc SQL over the input tables."""

import re
from collections.abc import Mapping
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from retentia.errors import SourceError
from retentia.functions.columns import quoted
from retentia.sources.catalog import Catalog
from retentia.sources.schemas import SCHEMAS

_COMMENT_PATTERN = r"--[^\n]*+|(?>/\*.*?\*/)"
_QUOTED_PATTERN = r"""\b[rR]'[^']*'|'(?:[^'\\]|\\.)*+'|"(?:[^"\\]|\\.)*+"|`[^`]*`"""
# Match quoted text and comments only to skip them, since semicolons inside them do not terminate the statement.
_TRAILING_SEMICOLON_PATTERN = re.compile(
    rf"({_QUOTED_PATTERN}|{_COMMENT_PATTERN})|;(?:[\s;]|{_COMMENT_PATTERN})*+\Z",
    re.DOTALL,
)


def run_query(
    catalog: Catalog, query: str, parameters: Mapping[str, object] | None = None
) -> DataFrame:
    """Run a Spark SQL query that references the input tables by name.

    Each ``:name`` placeholder is bound to a value from ``parameters``, without string interpolation.
    The tables are exposed as CTEs scoped to this query, so session views are unaffected.
    """
    table_names = dict.fromkeys((*SCHEMAS, *catalog.inputs.tables))
    referenced = [
        name
        for name in table_names
        if re.search(rf"(?i)(?<!\w){re.escape(name)}(?!\w)", query)
        and catalog.exists(name)
    ]
    table_dfs = {
        f"table_{index}": catalog.stored(name) for index, name in enumerate(referenced)
    }
    statement = _TRAILING_SEMICOLON_PATTERN.sub(r"\1", query)
    if table_dfs:
        ctes = ", ".join(
            f"{quoted(name)} AS (SELECT * FROM {{{alias}}})"
            for name, alias in zip(referenced, table_dfs)
        )
        escaped_statement = statement.replace("{", "{{").replace("}", "}}")
        statement = f"WITH {ctes} (\n{escaped_statement}\n)"
    sql_args = {
        name: _to_sql_parameter(value) for name, value in (parameters or {}).items()
    }
    try:
        return catalog.spark.sql(statement, args=sql_args, **table_dfs)
    except AnalysisException as error:
        if error.getCondition() == "UNBOUND_SQL_PARAMETER":
            raise SourceError(
                f"The query parameter {error.getMessageParameters()['name']} has no value."
            ) from error
        raise


def _to_sql_parameter(value: object) -> object:
    """Convert naive datetimes to ``TIMESTAMP_NTZ`` to match the tables; Spark would apply the system time zone."""
    if isinstance(value, datetime) and value.tzinfo is None:
        return expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")
    return value
