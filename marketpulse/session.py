"""Session helpers shared by the jobs.

All market times are UTC. Jobs call :func:`use_utc` so that dates derived from
timestamps (daily bars, retention cut-offs, CSV stamps) do not depend on the
machine the session was started on.

Jobs that write intermediate tables, checkpoints or model files do so below the
shared folder the cluster names in ``spark.checkpoint.dir``; :func:`work_dir`
hands out a fresh sub-folder there for each run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC and return the session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session has none: on a cluster this must be a shared file
    system path that every executor can reach, never a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an object-store or HDFS path) before running jobs "
            "that write intermediate tables"
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of job ``name`` below the checkpoint root."""
    return f"{checkpoint_root(spark)}/marketpulse/{name}-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in executor Python workers.

    Operators that run pandas code on executors (the Isolation Forest and the
    block-wise correlation) call this first. The package is zipped once per
    session into the shared checkpoint root and added with ``addPyFile``, so
    every executor, including ones started later, receives it.
    """
    sc = spark.sparkContext
    if getattr(sc, "_marketpulse_shipped", False):
        return
    import io
    import os
    import zipfile

    pkg = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in os.walk(pkg):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(folder, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    target = f"{checkpoint_root(spark)}/marketpulse/lib-{uuid.uuid4().hex[:12]}.zip"
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    out = path.getFileSystem(sc._jsc.hadoopConfiguration()).create(path, True)
    try:
        out.write(bytearray(buf.getvalue()))
    finally:
        out.close()
    sc.addPyFile(target)
    sc._marketpulse_shipped = True
