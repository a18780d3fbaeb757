"""Reference SQL for each job's output, used as documentation and to validate results in DuckDB.

Each query is a `.sql` file next to its job, written for clarity rather than scale. A query can
reference another by using a `{{name}}` placeholder in place of a table name.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def load_sql_definition(name: str) -> str:
    """Load `<name>.sql` with references inlined. It expects views named after the input tables."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql_definition(match[1])})", sql
    )


def list_sql_definitions() -> list[str]:
    return sorted(_SQL_FILES)
