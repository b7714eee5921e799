"""Reference SQL for each job, in the DuckDB dialect.

The queries define the expected output and are not optimized for scale; tests validate every job
against its query. They read the input tables as views and live in ``sql`` directories next to the
jobs. A ``${name}`` placeholder expands to the query with that name.
"""

from pathlib import Path
from string import Template

_PACKAGE_DIR = Path(__file__).parent


def list_sql_jobs() -> list[str]:
    """Return the sorted names of jobs that have a SQL definition."""
    return sorted(path.stem for path in _PACKAGE_DIR.glob("*/sql/*.sql"))


def load_sql_definition(name: str) -> str:
    """Load the SQL for a job or shared fragment, recursively expanding placeholders."""
    (path,) = _PACKAGE_DIR.glob(f"*/sql/**/{name}.sql")
    template = Template(path.read_text())
    return template.substitute(
        {ref: load_sql_definition(ref) for ref in template.get_identifiers()}
    )
