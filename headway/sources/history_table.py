"""The vehicle history table: declared with an explicit schema and column comments, then written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from headway.schemas import VEHICLE_HISTORY_COMMENTS, VEHICLE_HISTORY_DDL

TABLE_COMMENT = "Type-2 history of flat vehicle positions per feed, from ordered full snapshots"


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_history_table(spark: SparkSession, name: str, location: str) -> None:
    """(Re)declare ``name`` as a Parquet table at ``location`` with the history schema and comments.

    Dropping the previous declaration removes only the catalog entry; the
    table is external, so no data under any location is deleted.
    """
    schema = StructType.fromDDL(VEHICLE_HISTORY_DDL)
    columns = ",\n  ".join(
        f"`{f.name}` {f.dataType.simpleString().upper()} COMMENT {_quote(VEHICLE_HISTORY_COMMENTS[f.name])}"
        for f in schema.fields)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(
        f"CREATE TABLE {name} (\n  {columns}\n) USING parquet "
        f"COMMENT {_quote(TABLE_COMMENT)} LOCATION {_quote(location)}")


def write_history(history: DataFrame, name: str) -> None:
    """Fill the freshly declared table with ``history``."""
    history.write.insertInto(name)
