"""DuckDB reference queries for testing some of the reports on small tables."""

from importlib.resources import files


def load_sql(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text()
