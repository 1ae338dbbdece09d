"""Intermediate results, kept in the shared folder named by ``spark.checkpoint.dir``.

Everything written here outlives the executor that computed it, so a lost machine costs a re-read and
never a changed result. Only a local master may leave the setting out; it gets a folder that goes when it ends.
"""

import tempfile

from pyspark.sql import DataFrame, SparkSession

from matchlens.sources.hadoop import escape_glob, make_temporary_folder


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(
            configured_dir or make_temporary_folder(spark, tempfile.gettempdir())
        )
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique, unused directory path on shared storage that is cleaned up on application exit."""
    return f"{make_temporary_folder(spark, _get_scratch_root(spark))}/{name}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly compute ``df`` and truncate its lineage with a reliable checkpoint."""
    _get_scratch_root(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Like ``materialize``, but round-trip through Parquet so that the planner has accurate size statistics.

    A checkpoint inherits its plan's size estimate, and a join's estimate is the product of its inputs' estimates.
    Iterative self-joins must therefore use this function: with checkpoints, the number of digits in the estimate
    doubles on every iteration, until planning takes longer than execution.
    """
    path = new_scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))
