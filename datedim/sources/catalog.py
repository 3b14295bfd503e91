"""Named tables in the session's catalog, replaced as a whole.

A name points at the folder of one complete version. Publishing again writes the new version
to a folder of its own and then moves the pointer, which is one change in the catalog. A
reader that looks the name up gets all old rows or all new ones, and a write that fails
leaves the name as it was. Earlier folders stay, so queries that already run finish on them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _columns(schema: T.StructType) -> list[tuple[str, T.DataType]]:
    return [(f.name, f.dataType) for f in schema.fields]


def _point(spark: SparkSession, name: str, folder: str) -> None:
    location = folder.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")


def publish_folder(spark: SparkSession, name: str, folder: str, schema: T.StructType, description: str) -> None:
    """Make ``name`` the table of the Parquet files in ``folder``.

    Column descriptions are taken from the ``comment`` in the fields' metadata. If the name
    already holds a table, that must have the same columns; otherwise ``ValueError`` is raised and nothing changes.
    """
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, path=folder, source="parquet", schema=schema, description=description)
        return
    if _columns(spark.table(name).schema) != _columns(schema):
        raise ValueError(f"{name} already names a table with other columns")
    _point(spark, name, folder)


def _buckets(spark: SparkSession, name: str) -> str:
    found = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE EXTENDED {name}").collect()}
    return f"{found.get('Num Buckets')} {found.get('Bucket Columns')} {found.get('Sort Columns')}"


def publish_by_key(spark: SparkSession, df: DataFrame, name: str, key: str, folder: str, buckets: int | None = None) -> None:
    """Store ``df`` under ``name`` in ``buckets`` parts by ``key``, each sorted by it.

    Tables with the same number of buckets join on that key without a shuffle. The default
    is the session's number of shuffle partitions. Each part is written by one task as one file, streamed
    and sorted on disk if need be. ``folder`` holds all versions of the table.

    A table with the same columns and layout is replaced by moving the name to the new version;
    one with another layout is dropped from the catalog first.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    version = f"{name}_{uuid.uuid4().hex}"
    path = f"{folder.rstrip('/')}/{version}"
    df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(version)
    if spark.catalog.tableExists(name):
        if _columns(spark.table(name).schema) == _columns(df.schema) and _buckets(spark, name) == _buckets(spark, version):
            _point(spark, name, path)
            spark.sql(f"DROP TABLE {version}")  # the entry made above; its files now belong to the name
            return
        spark.sql(f"DROP TABLE {name}")
    spark.sql(f"ALTER TABLE {version} RENAME TO {name.rsplit('.', 1)[-1]}")
