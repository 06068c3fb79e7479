"""Where jobs put what they write: a shared folder named by the cluster.

Outputs, checkpoints and stream progress go under the folder that the
session's ``spark.checkpoint.dir`` names, which on a cluster is shared
storage every executor can reach. Each run takes a fresh sub-folder, so
runs never clear or overwrite one another's files.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Catalog database of the tables that jobs publish under fixed names.
DATABASE = "trendlake"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` (or a folder already set on the
    context). Only a local-mode session with neither gets a fresh folder of
    its own; on a cluster a missing setting is an error, because a
    machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for this job")
    folder = tempfile.mkdtemp(prefix="trendlake-")
    sc.setCheckpointDir(folder)
    return folder


def run_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """The folder of one run of ``job`` under the shared folder: a new, empty one unless a run is named."""
    return f"{shared_dir(spark)}/trendlake/{job}/{run_id or uuid.uuid4().hex}"


def use_database(spark: SparkSession, database: str = DATABASE) -> str:
    """Create the catalog database for published tables if it is missing; returns its name."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{shared_dir(spark)}/trendlake/catalog/{database}'")
    return database


def fresh_database(spark: SparkSession, job: str, location: str) -> str:
    """Create a new catalog database for one run, stored under ``location``; returns its name."""
    name = f"{re.sub(r'[^a-z0-9_]', '_', job.lower())}_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{location}'")
    return name
