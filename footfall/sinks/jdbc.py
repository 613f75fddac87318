"""Export a table to a relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Column types for databases whose default text type cannot be compared.
REPORT_COLUMN_TYPES = "category VARCHAR(64)"


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
               column_types: str | None = REPORT_COLUMN_TYPES) -> None:
    """Create ``table`` and insert the rows; fails if the table exists.

    Only the DataFrame's own columns are written (no index column).  Each
    task writes its partition over its own connection, so the write is as
    parallel as the DataFrame; repartition first to bound the connections.
    """
    props = dict(properties or {})
    if column_types:
        props.setdefault("createTableColumnTypes", column_types)
    df.write.mode("errorifexists").jdbc(url, table, properties=props)
