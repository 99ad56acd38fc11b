import duckdb
import pyarrow as pa


def run_statement(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(query))
