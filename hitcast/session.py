"""Where jobs keep their intermediate and side outputs.

Jobs that write (models, quarantine tables, prediction files, stream
checkpoints) put their files under the shared folder the cluster names in
``spark.checkpoint.dir``. The setting is read from the session and never made
here: Spark takes it only when a session starts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder that the session was started with."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("start the session with spark.checkpoint.dir set to a folder that the whole cluster shares, "
                           "or give the job an out_dir")
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """The path of a new folder, unique to this run of ``job``, under the shared folder."""
    return f"{shared_dir(spark)}/hitcast/{job}-{uuid.uuid4().hex[:12]}"


def table_path(tables_dir: str, name: str) -> str:
    """Location of a Parquet table inside a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
