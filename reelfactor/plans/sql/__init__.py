"""Reference implementations of the deterministic jobs in DuckDB SQL.

The queries implement the definitions directly, using pairwise sums and full sorts, and share no
logic with the Spark jobs. The tests compare the results of both implementations.
"""

from importlib.resources import files


def load_job_query(job: str) -> str:
    """Load a job's reference query, which reads from views named after the input tables."""
    return with_shared_ctes(_read_sql_file(job))


def with_shared_ctes(query: str) -> str:
    """Make the common table expressions of ``shared_terms.sql`` available to ``query``."""
    return f"{_read_sql_file('shared_terms')}\nSELECT * FROM (\n{query}\n)"


def list_sql_jobs() -> list[str]:
    names = (entry.name for entry in files(__name__).iterdir())
    stems = {name.removesuffix(".sql") for name in names if name.endswith(".sql")}
    return sorted(stems - {"shared_terms"})


def _read_sql_file(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
