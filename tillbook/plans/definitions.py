"""Reference implementations of the queries in plain DuckDB SQL, used by tests to check results.

``sql/<name>.sql`` defines the query of that name over views of the chain's tables. Each
``{{part}}`` placeholder expands to the subquery in ``sql/shared/<part>.sql``.
"""

import re
from importlib import resources

_PLACEHOLDER_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def definition_sql(name: str) -> str:
    """Load a query's reference SQL with all placeholders expanded."""
    sql_file = resources.files(__package__).joinpath("sql", f"{name}.sql")
    return expand_placeholders(sql_file.read_text(encoding="utf-8"))


def expand_placeholders(statement: str) -> str:
    """Replace each ``{{part}}`` placeholder with its shared subquery."""
    return _PLACEHOLDER_PATTERN.sub(
        lambda match: "(\n" + definition_sql(f"shared/{match[1]}") + ")", statement
    )
