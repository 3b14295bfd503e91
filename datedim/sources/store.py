"""Versioned Parquet tables with an atomic commit.

A table lives in a folder. Each write goes to a fresh version folder
``<table>/v-<timestamp>-<id>/``, written by Spark's own committer. Only after the data
is complete (and any validation has passed) is a small commit record written under
``<table>/_commits/``. Records are numbered: a writer claims the next number by creating
a file that must not exist yet, writes its record beside it and renames it, so clocks
don't matter, two writers never share a number, and no reader sees half a record.
Readers take the highest number, so they see either the previous table or the new one,
never a mix, and a run that fails part way leaves nothing a reader can see. Earlier versions are left
in place for time travel and for the operator's own retention policy.

File-system calls go through Hadoop's ``FileSystem`` API, so the same code works on
HDFS, object stores and local disks.
"""

from __future__ import annotations

import datetime as _dt
import json
import time
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

COMMITS = "_commits"


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def _join(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *parts])


def exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _jvm_fs(spark, path)
    return bool(fs.exists(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file; fails if it already exists."""
    fs, p, _ = _jvm_fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p, jvm = _jvm_fs(spark, path)
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p, _ = _jvm_fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def new_version_id() -> str:
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"v-{now}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, table_path: str, version: str | None = None,
                  partition_by: list[str] | None = None) -> str:
    """Write ``df`` into a new, not yet committed version folder; returns its id."""
    version = version or new_version_id()
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(_join(table_path, version))
    return version


def commit(spark: SparkSession, table_path: str, version: str, schema: T.StructType,
           description: str = "", extra: dict | None = None, after: int | None = None) -> dict:
    """Make ``version`` the current table (see ``publish`` for ``after``). The commit record carries the declared schema
    (nullability and column descriptions included), which Parquet alone does not keep."""
    record = {
        "version": version,
        "committed_at": _dt.datetime.now(_dt.timezone.utc).isoformat(),
        "description": description,
        "schema": json.loads(schema.json()),
        **(extra or {}),
    }
    publish(spark, table_path, record, after)
    return record


def _number(name: str) -> int:
    """A record's or claim's number; records named by time, as earlier releases wrote them, come first."""
    stem = name.split(".")[0]
    return int(stem) if stem.isdigit() else 0


class Outdated(RuntimeError):
    """Another writer has published since the table was read."""


#: Seconds after which a number that was claimed but not published counts as given up.
_CLAIM_SECONDS = 10


def latest_number(spark: SparkSession, table_path: str) -> int:
    """The highest number in use. Read it before the table, and give it to ``publish`` to notice other writers.

    A writer that is about to publish is waited for."""
    deadline = time.monotonic() + _CLAIM_SECONDS
    while True:
        names = list_names(spark, _join(table_path, COMMITS))
        highest = max(map(_number, names), default=0)
        published = max((_number(n) for n in names if n.endswith(".json")), default=0)
        if highest == published or time.monotonic() > deadline:
            return highest
        time.sleep(0.1)


def publish(spark: SparkSession, table_path: str, record: dict, after: int | None = None) -> None:
    """Make ``record`` the table's newest commit.

    With ``after``, the number that ``latest_number`` gave before the table was read, ``Outdated`` is raised, and nothing
    published, if another writer was faster."""
    folder = _join(table_path, COMMITS)
    draft = _join(folder, f"{uuid.uuid4().hex}.draft")
    write_text(spark, draft, json.dumps(record, sort_keys=True))
    number = (latest_number(spark, table_path) if after is None else after) + 1
    while not _claim(spark, _join(folder, f"{number:012d}.claim")):
        if after is not None:
            raise Outdated(table_path)
        number += 1
    fs, source, jvm = _jvm_fs(spark, draft)
    if not fs.rename(source, jvm.org.apache.hadoop.fs.Path(_join(folder, f"{number:012d}.json"))):
        raise OSError(f"could not publish commit {number} of {table_path}")


def _claim(spark: SparkSession, path: str) -> bool:
    """Create an empty file; False if it exists, also if another writer was faster."""
    fs, p, _ = _jvm_fs(spark, path)
    try:
        return bool(fs.createNewFile(p))
    except Py4JJavaError:
        if fs.exists(p):
            return False
        raise


def latest_commit(spark: SparkSession, table_path: str) -> dict | None:
    names = [n for n in list_names(spark, _join(table_path, COMMITS)) if n.endswith(".json")]
    if not names:
        return None
    return json.loads(read_text(spark, _join(table_path, COMMITS, max(names, key=lambda n: (_number(n), n)))))


def declared_schema(record: dict) -> T.StructType:
    return T.StructType.fromJson(record["schema"])


def read_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The newest committed version of a table; raises if nothing was ever committed."""
    record = latest_commit(spark, table_path)
    if record is None:
        raise FileNotFoundError(f"no committed table at {table_path}")
    schema = declared_schema(record)
    df = spark.read.schema(schema).parquet(_join(table_path, record["version"]))
    return df.select(*schema.fieldNames())


def write_table(spark: SparkSession, df: DataFrame, table_path: str, schema: T.StructType | None = None,
                description: str = "", partition_by: list[str] | None = None,
                extra: dict | None = None, after: int | None = None) -> dict:
    """Write and commit ``df`` as the new version of the table at ``table_path`` (see ``publish`` for ``after``)."""
    schema = schema or df.schema
    version = write_version(df, table_path, partition_by=partition_by)
    return commit(spark, table_path, version, schema, description, extra, after)
