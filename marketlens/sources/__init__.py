"""Sources and sinks: raw exports, stored tables, CSV files, JDBC and SQL."""

from marketlens.sources.files import load_results, read_csv_table, write_table
from marketlens.sources.jdbc import read_jdbc_table
from marketlens.sources.population import population_dimension
from marketlens.sources.sql import run_sql
from marketlens.sources.tables import RawTables, conform, load_raw_tables, load_table, table_path

__all__ = [
    "RawTables",
    "conform",
    "load_raw_tables",
    "load_results",
    "load_table",
    "population_dimension",
    "read_csv_table",
    "read_jdbc_table",
    "run_sql",
    "table_path",
    "write_table",
]
