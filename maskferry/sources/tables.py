"""Reading the lake's parquet tables and registering them in the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from maskferry.session import join_path
from maskferry.sinks.text_table import same_location


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return join_path(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of ``<name>.parquet`` tables."""
    return spark.read.parquet(table_path(folder, name))


REGISTERED_MARK = "maskferry.registered"


def register_parquet_table(spark: SparkSession, table: str, path: str, repoint: bool = False) -> None:
    """Declare ``db.table`` in the catalog over existing parquet files (no copy).

    The table takes its columns, order and types from the files and carries
    a table property marking it as declared here. An existing table over the
    same path is kept. One over another path raises -- unless ``repoint`` is
    set and the table carries that mark: then only its catalog entry is
    replaced. Tables declared by anyone else are never dropped, and files
    are never touched.
    """
    database, name = table.split(".")

    def q(s: str) -> str:
        return "`" + s.replace("`", "``") + "`"

    full = f"{q(database)}.{q(name)}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {q(database)}")
    if spark.catalog.tableExists(full):
        info = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {full}").collect()}
        if same_location(info.get("Location") or "", path):
            return
        props = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {full}").collect()}
        if not (repoint and props.get(REGISTERED_MARK) == "true"):
            raise ValueError(f"table {table} already exists over another location")
        spark.sql(f"DROP TABLE {full}")
    lit = "'" + path.replace("\\", "\\\\").replace("'", "\\'") + "'"
    spark.sql(f"CREATE TABLE {full} USING parquet LOCATION {lit} TBLPROPERTIES ('{REGISTERED_MARK}' = 'true')")
