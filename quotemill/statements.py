"""Reference DuckDB SQL queries that compute each job's expected output from the input tables.

The jobs never run this SQL. It is the specification that the tests validate them against. Each
query is named after its job, lives in the `sql` directory next to it, and may use the common
table expressions in `plans/sql/terms`.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_TERMS_DIR = _PACKAGE_DIR / "plans" / "sql" / "terms"


def get_job_sql(job_name: str) -> str | None:
    """Return the job's reference query, or None if its result cannot be expressed in SQL."""
    for path in _PACKAGE_DIR.glob(f"*/sql/{job_name}.sql"):
        return expand_terms(path.read_text(encoding="utf-8"))
    return None


def expand_terms(sql: str) -> str:
    """Replace each `{{term}}` or `{{term of source}}` with the term's query in parentheses."""

    def expand_placeholder(match: re.Match) -> str:
        term_sql = (_TERMS_DIR / f"{match[1]}.sql").read_text(encoding="utf-8")
        return f"(\n{expand_terms(term_sql.replace('{{source}}', match[2] or ''))})"

    return re.sub(r"\{\{(\w+)(?: of (\w+))?\}\}", expand_placeholder, sql)
