"""Run user-supplied SQL against DataFrames without leaving temporary views in the session."""

import re
from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import DataFrame

# Matches a two-part name with an optional trailing dot. Also matches quoted text and comments to skip them.
_SQL_TOKEN_PATTERN = re.compile(
    r"""'(?:[^'\\]|\\.)*' | "(?:[^"\\]|\\.)*" | --[^\n]* | /\*.*?\*/
    | (?P<name> (?:\b\w+|`\w+`) \s*\.\s* (?:\w+|`\w+`) | `\w+\.\w+` ) (?P<dot>\s*\.)? | `[^`]*`""",
    re.VERBOSE | re.DOTALL,
)


def query_views(statement: str, views: Mapping[str, DataFrame]) -> DataFrame:
    """Run a single SQL query against query-scoped views. A trailing semicolon is allowed.

    The statement runs as a subquery, so it is read-only. A view named `zone.table` can also be referenced as
    `table`, unless the query shadows that name. Only catalog tables can have two-part names, so these are
    rewritten to unique generated names that the query cannot shadow.
    """
    cte_names = {name.lower(): f"view_{uuid4().hex}" for name in views}

    def resolve_reference(match: re.Match) -> str:
        name = re.sub(r"[`\s]", "", match["name"] or "").lower()
        if name not in cte_names:
            return match[0]
        return (
            f"{_unqualified_name(name)}."
            if match["dot"]
            else f"({cte_names[name]} AS {_unqualified_name(name)})"
        )

    body = (
        _SQL_TOKEN_PATTERN.sub(resolve_reference, statement.strip().rstrip(";"))
        .replace("{", "{{")
        .replace("}", "}}")
    )
    view_dfs = {cte_names[name.lower()]: df for name, df in views.items()}
    ctes = (
        f"{cte} AS (FROM {{{cte}}}), {_unqualified_name(name)} AS (FROM {cte})"
        for name, cte in cte_names.items()
    )
    spark = next(iter(views.values())).sparkSession
    return spark.sql(f"WITH {', '.join(ctes)} SELECT * FROM (\n{body}\n)", **view_dfs)


def _unqualified_name(name: str) -> str:
    return f"`{name.rpartition('.')[2]}`"
