"""Reference implementations of the relational jobs, written as DuckDB SQL over the input tables.

The statements favour readability over performance. They serve as documentation, and the tests compare
each job's output with that of its statement. Shared view definitions are in `views/`.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent
_STATEMENT_PATHS = {
    path.stem: path
    for folder in (_SQL_DIR, _SQL_DIR.parents[1] / "streaming")
    for path in folder.glob("*.sql")
}
_VIEW_PATHS = {path.stem: path for path in sorted((_SQL_DIR / "views").glob("*.sql"))}


def list_job_names() -> list[str]:
    """Return the sorted names of the jobs that have a SQL statement."""
    return sorted(_STATEMENT_PATHS)


def load_statement(job_name: str) -> str:
    """Load a job's SQL statement, with the views it references inlined."""
    return inline_views(_STATEMENT_PATHS[job_name].read_text())


def inline_views(query: str) -> str:
    """Recursively inline the shared views that a query references as CTEs."""
    referenced_views = [
        name for name in _VIEW_PATHS if re.search(rf"(FROM|JOIN) {name}\b", query)
    ]
    ctes = ",\n".join(
        f"{name} AS (\n{inline_views(_VIEW_PATHS[name].read_text())})"
        for name in referenced_views
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})" if referenced_views else query
