"""Session settings the jobs rely on, and the shared work folder.

Jobs that write (store appends, ledgers, archives) place their output under
the cluster's shared checkpoint folder, read from ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import secrets
import uuid

from pyspark.sql import SparkSession

SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[8]", shuffle_partitions: int = 8, checkpoint_dir: str | None = None,
                  app_name: str = "tekflow", driver_memory: str = "16g") -> SparkSession:
    """A session with the settings above; ``checkpoint_dir`` is used only if none is configured.

    ``driver_memory`` matters in local mode, where the driver JVM also runs the tasks.
    """
    b = SparkSession.builder.master(master).appName(app_name).config("spark.driver.memory", driver_memory)
    for k, v in SESSION_CONF.items():
        b = b.config(k, v)
    b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not shared_dir(spark, required=False):
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_dir(spark: SparkSession, required: bool = True) -> str | None:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``)."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d and required:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that write need a shared folder")
    return d


def session_secret(spark: SparkSession, name: str) -> str:
    """The secret that ``tekflow.secret.<name>`` sets; a session without one gets a random one of its own."""
    key = f"tekflow.secret.{name}"
    if not spark.conf.get(key, ""):
        spark.conf.set(key, secrets.token_hex(32))
    return spark.conf.get(key)


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark).rstrip('/')}/tekflow/{job}/{uuid.uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Make ``tekflow`` importable in the Python workers (once per session).

    Operators that run Python on executors (archive encoding and signing,
    request answering, keyed stream state) call this.  The package is zipped
    into the shared folder when one is configured and registered with
    ``addPyFile``, which distributes it to every executor.
    """
    import os
    import tempfile
    import zipfile

    import tekflow

    if spark.conf.get("tekflow.shipped", "") == "true":
        return
    pkg_dir = os.path.dirname(os.path.abspath(tekflow.__file__))
    root = os.path.dirname(pkg_dir)
    shared = shared_dir(spark, required=False)
    if shared and (shared.startswith("/") or shared.startswith("file:")):
        target_dir = shared.replace("file:", "", 1).rstrip("/") + f"/tekflow/package/{uuid.uuid4().hex}"
        os.makedirs(target_dir, exist_ok=True)
    else:
        target_dir = tempfile.mkdtemp(prefix="tekflow-package-")
    path = os.path.join(target_dir, "tekflow.zip")
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as z:
        for dirpath, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(dirpath, f)
                    z.write(full, os.path.relpath(full, root))
    spark.sparkContext.addPyFile(path)
    spark.conf.set("tekflow.shipped", "true")


def materialize(df, job: str):
    """Write ``df`` once to a fresh folder under the shared folder and read it back.

    Cuts the lineage (a retry re-reads the written rows instead of
    recomputing them) and stops the optimizer from re-evaluating expensive
    expressions, such as body and token parsing, in every later filter.
    """
    spark = df.sparkSession
    path = run_folder(spark, job)
    df.write.parquet(path)
    return spark.read.parquet(path)
