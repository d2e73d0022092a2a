"""Reading document tables and staging intermediate results."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from marketpulse.session import work_dir


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents table of a table folder."""
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.option("compression", "zstd").parquet(path)
    df.sparkSession.sparkContext._jvm.System.gc()
    return df.sparkSession.read.schema(df.schema).parquet(path)


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared checkpoint folder and read it back.

    This cuts the lineage: later jobs reread the files instead of computing the
    rows again, also after an executor was lost. Spark deletes the files of a
    shuffle once the driver has freed the plan that made it, so the driver's
    memory is cleaned here, before long chains of steps fill the disks.
    """
    return _written(df, work_dir(df.sparkSession, name))


@contextmanager
def staging(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """:func:`staged` for a table that nothing reads after the block; its files are deleted then."""
    path = work_dir(df.sparkSession, name)
    yield _written(df, path)
    jvm = df.sparkSession.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
