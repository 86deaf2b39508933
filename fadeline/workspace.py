"""Shared storage for intermediate results.

Reused results are written to the folder configured by ``spark.checkpoint.dir``, so they survive
executor loss.
"""

import atexit
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from fadeline.errors import BadInputError


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, defaulting to a temporary one in local mode."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_folder = spark.conf.get("spark.checkpoint.dir", None)
        sc.setCheckpointDir(configured_folder or _get_local_scratch_folder(sc.master))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialise(table: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``table`` to reliable storage, truncating its lineage."""
    get_shared_folder(table.sparkSession)
    return table.checkpoint()


def store(table: DataFrame, prefix: str) -> DataFrame:
    """Materialise ``table`` as Parquet: smaller than a checkpoint, and supports column pruning."""
    spark = table.sparkSession
    folder = new_scratch_path(spark, prefix)
    table.write.option("compression", "zstd").parquet(folder)
    return spark.read.schema(table.schema).parquet(folder)


def _get_local_scratch_folder(master: str) -> str:
    if not master.startswith("local"):
        raise BadInputError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    folder = tempfile.mkdtemp(prefix="fadeline-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder
