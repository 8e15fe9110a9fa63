"""Reference SQL for the job results, in DuckDB's dialect.

Each package's `sql` directory defines the expected output of its jobs as simply as possible, with
no regard for scalability. The tests compare the Spark jobs against these statements.
"""

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def statement_names() -> set[str]:
    return {path.stem for path in _PACKAGE.glob("*/sql/*.sql")}


def load_statement(name: str) -> str:
    """Load `<name>.sql` and its dependencies as a single query over the input tables.

    A `-- uses: a, b AS c` directive includes other statements as CTEs. The first definition of an
    alias takes precedence, which lets a statement override an input of its dependencies.
    """
    ctes: dict[str, str] = {}

    def add_cte(statement_name: str, alias: str) -> None:
        if alias in ctes:
            return
        (path,) = _PACKAGE.glob(f"*/sql/{statement_name}.sql")
        sql = path.read_text(encoding="utf-8")
        for directive in _USES_PATTERN.findall(sql):
            for dependency in directive.split(", "):
                dependency_name, _, dependency_alias = dependency.partition(" AS ")
                add_cte(dependency_name, dependency_alias or dependency_name)
        ctes[alias] = sql

    add_cte(name, name)
    definitions = ",\n".join(f"{alias} AS (\n{sql})" for alias, sql in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM {name}"
