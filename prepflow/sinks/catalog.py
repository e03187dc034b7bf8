"""External, partitioned Parquet tables in the session catalog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def quote_ident(name: str) -> str:
    """Back-quote an identifier, doubling any back quote inside it."""
    return "`" + name.replace("`", "``") + "`"


def quote_string(text: str) -> str:
    """A Spark SQL string literal for ``text``."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def table_ident(database: str, table: str) -> str:
    return f"{quote_ident(database)}.{quote_ident(table)}"


def type_ddl(kind: T.DataType) -> str:
    """A data type as SQL, with the names of nested fields quoted."""
    if isinstance(kind, T.StructType):
        return "struct<" + ", ".join(f"{quote_ident(f.name)}: {type_ddl(f.dataType)}" for f in kind.fields) + ">"
    if isinstance(kind, T.ArrayType):
        return f"array<{type_ddl(kind.elementType)}>"
    if isinstance(kind, T.MapType):
        return f"map<{type_ddl(kind.keyType)}, {type_ddl(kind.valueType)}>"
    return kind.simpleString()


def schema_ddl(schema: T.StructType) -> str:
    """Column list for CREATE TABLE, every name quoted."""
    return ", ".join(f"{quote_ident(f.name)} {type_ddl(f.dataType)}" for f in schema.fields)


def ensure_external_table(
    spark: SparkSession,
    database: str,
    table: str,
    schema: T.StructType,
    location: str,
    partition_by: Sequence[str] = ("difficulty",),
    database_location: str | None = None,
) -> str:
    """Create the database and an external partitioned Parquet table if absent.

    Partitions already stored at ``location`` are registered, so existing
    files are visible.  Calling again changes nothing.  Returns the quoted
    table name.
    """
    db_sql = f"CREATE DATABASE IF NOT EXISTS {quote_ident(database)}"
    if database_location:
        db_sql += f" LOCATION {quote_string(database_location)}"
    spark.sql(db_sql)
    name = table_ident(database, table)
    if not spark.catalog.tableExists(name):
        parts = ", ".join(quote_ident(c) for c in partition_by)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({schema_ddl(schema)}) USING parquet"
            + (f" PARTITIONED BY ({parts})" if parts else "")
            + f" LOCATION {quote_string(location)}"
        )
        if partition_by and _has_files(spark, location):
            spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    return name


def _has_files(spark: SparkSession, location: str) -> bool:
    """True when ``location`` exists and holds at least one file."""
    from pyspark.errors import AnalysisException

    try:
        listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(location)
        return listing.select("path").limit(1).count() > 0
    except AnalysisException:
        return False


def add_table_columns(spark: SparkSession, database: str, table: str, schema: T.StructType) -> None:
    """Add the columns of ``schema`` that the table lacks; rows it already has read as NULL there.

    No stored file is touched, and adding the same columns again changes nothing.
    A column that the table has with another type is rejected, and then none is added.
    """
    name = table_ident(database, table)
    present = {f.name.lower(): f.dataType for f in spark.table(name).schema.fields}
    clashing = [f.name for f in schema.fields if type_ddl(present.get(f.name.lower(), f.dataType)) != type_ddl(f.dataType)]
    if clashing:
        raise ValueError(f"columns of another type in {database}.{table}: {clashing}")
    missing = [f for f in schema.fields if f.name.lower() not in present]
    if missing:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({schema_ddl(T.StructType(missing))})")


def append_table(df: DataFrame, database: str, table: str) -> None:
    """Append ``df`` through the catalog, matching columns by name.

    New partitions are registered; a column the table lacks is rejected
    before anything is written.  Columns that ``df`` lacks are NULL in its rows,
    except for partition columns, which it must have.
    """
    spark = df.sparkSession
    name = table_ident(database, table)
    columns = spark.catalog.listColumns(name)
    target = [c.name for c in columns]
    extra = [c for c in df.columns if c not in target]
    if extra:
        raise ValueError(f"columns not in {database}.{table}: {extra}")
    parts = [c.name for c in columns if c.isPartition]
    left_out = [c for c in parts if c not in df.columns]
    if left_out:
        raise ValueError(f"partition columns of {database}.{table} missing: {left_out}")
    df = df.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in spark.table(name).schema if f.name not in df.columns])
    # As in ``append_parquet``, the number of files follows the data's size.
    writer = df.hint("rebalance", *parts).write.format("parquet").mode("append")
    if parts:
        writer = writer.partitionBy(*parts)
    writer.saveAsTable(name)

