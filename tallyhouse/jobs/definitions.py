"""Reference definitions of each job's output, written in plain DuckDB SQL over the input tables.

The files in `sql/` prioritize clarity and correctness over speed, and the tests compare each job with its file.
A file can select from another by name, or inline its SQL with `{name}` to apply it to different input rows.
Run timestamp columns are excluded. NaN is detected by string comparison, because Parquet statistics omit
NaN and DuckDB therefore infers that `isnan` is always false.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_COMMENT_OR_STRING_LITERAL = re.compile(r"--[^\n]*|'[^']*'")


def list_definition_names() -> set[str]:
    """Return the names of all SQL definitions, including both jobs and their dependencies."""
    return {
        file.name.removesuffix(".sql")
        for file in _SQL_DIR.iterdir()
        if file.name.endswith(".sql")
    }


def _text(name: str) -> str:
    sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{(\w+)\}", lambda match: _text(match[1]), sql)


def prepend_ctes(query: str) -> str:
    """Make a query self-contained by prepending the definitions it depends on as CTEs."""
    definition_names = list_definition_names()
    ctes = {}

    def add_dependencies(sql: str) -> None:
        for name in re.findall(r"\w+", _COMMENT_OR_STRING_LITERAL.sub("", sql)):
            if name in definition_names and name not in ctes:
                add_dependencies(_text(name))
                ctes[name] = f"{name} AS (\n{_text(name)})"

    add_dependencies(query)
    cte_sql = ",\n".join(ctes.values())
    return f"WITH {cte_sql}\nSELECT * FROM (\n{query})" if ctes else query


def build_query(name: str) -> str:
    """Build a self-contained query for the named definition."""
    return prepend_ctes(f"SELECT * FROM {name}")
