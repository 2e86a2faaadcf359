"""Catalog views that show a stored table in another form and remember which one it is."""

from __future__ import annotations

from pyspark.sql import SparkSession

STORED = "maskferry.stored"


def quoted_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def quoted(table: str) -> str:
    """``db.table`` as SQL reads it, whatever the names hold."""
    return ".".join(map(quoted_name, table.split(".")))


def create_view_over(spark: SparkSession, view: str, stored: str, select: str) -> None:
    """Declare the view ``db.view`` as ``select``, which reads the table ``stored``."""
    spark.sql(f"CREATE VIEW {quoted(view)} TBLPROPERTIES ('{STORED}' = '{stored}') AS {select}")


def stored_table(spark: SparkSession, view: str) -> str | None:
    """The table behind a view declared here; None for all other tables and views."""
    if not spark.catalog.tableExists(quoted(view)):
        return None
    return {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {quoted(view)}").collect()}.get(STORED)
