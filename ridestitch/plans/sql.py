"""Load the DuckDB reference SQL that tests use to verify query results.

Each statement is stored next to its query as <name>.sql. A directive such as `-- uses: a, b as c`
prepends other statements or input tables as common table expressions (CTEs).
"""

import re
from pathlib import Path

from ridestitch.sources.tables import TABLE_SCHEMAS

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_sql(name: str) -> str:
    """Return the SQL statement `name` with its dependencies recursively inlined as CTEs."""
    if name in TABLE_SCHEMAS:
        return f"SELECT * FROM {name}"
    (sql_path,) = Path(__file__).parent.glob(f"*/{name}.sql")
    sql = sql_path.read_text(encoding="utf-8")
    dependencies = [
        dep.split(" as ")
        for line in _USES_PATTERN.findall(sql)
        for dep in line.split(", ")
    ]
    if not dependencies:
        return sql
    ctes = ",\n".join(f"{dep[-1]} AS (\n{load_sql(dep[0])})" for dep in dependencies)
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})"
