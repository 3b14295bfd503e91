"""Where jobs keep the tables, quarantines and stream checkpoints they write.

Jobs write under one shared folder that every executor can reach. It is taken from
the session: ``datedim.output.dir`` when set, otherwise a ``datedim`` folder inside
the cluster's ``spark.checkpoint.dir``. Only a local-mode session without
either setting gets a folder of its own; on a cluster a machine-local folder would be
invisible to executors on other hosts, so the setting is required there.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

OUTPUT_CONF = "datedim.output.dir"


def checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    value = spark.conf.get(OUTPUT_CONF, None)
    if value:
        return value.rstrip("/")
    base = checkpoint_dir(spark)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"no shared folder for job output: set {OUTPUT_CONF} or spark.checkpoint.dir on the session")
        # In local mode the driver host is the whole cluster, so a folder of its own is shared.
        base = tempfile.mkdtemp(prefix="datedim-")
        spark.sparkContext.setCheckpointDir(base)
        base = spark.sparkContext.getCheckpointDir() or base
    return base.rstrip("/") + "/datedim"


def output_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([output_root(spark), *parts])


def table_path(root: str, name: str) -> str:
    """Path of an input table ``name`` stored as Parquet under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def source_tag(root: str) -> str:
    """Short, stable name for an input folder, so outputs of different inputs never mix."""
    import hashlib

    clean = root.rstrip("/")
    name = clean.rsplit("/", 1)[-1] or "root"
    return f"{name}-{hashlib.sha1(clean.encode('utf-8')).hexdigest()[:10]}"


def job_output(spark: SparkSession, root: str, name: str) -> str:
    """Output location of job ``name`` run on the input folder ``root``."""
    return output_path(spark, name, source_tag(root))
