"""Outputs that later sessions find by name.

Every run of a job writes a new folder. A small table beside the folders says which one is
current: publishing an output appends one row to it. Readers get the old or the new output,
never a half-written one, and nothing is deleted or overwritten.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Row, SparkSession
from pyspark.sql import functions as F

_ROW = "number bigint, path string, state string"


def lasting_root(spark: SparkSession) -> str:
    """The folder of lasting outputs, in the warehouse folder that all sessions share."""
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/pubgraph"


def new_folder(spark: SparkSession, kind: str) -> str:
    """The path of a new folder for one run's output; nothing is created yet."""
    return f"{lasting_root(spark)}/{kind}-{uuid.uuid4().hex}"


def _log(spark: SparkSession, name: str) -> str:
    return f"{lasting_root(spark)}/current/{hashlib.sha256(name.encode()).hexdigest()[:32]}"


def current(spark: SparkSession, name: str) -> Row | None:
    """(number, path, state) of what was last published under ``name``, if anything was."""
    try:
        return spark.read.schema(_ROW).parquet(_log(spark, name)).orderBy(F.desc("number")).first()
    except AnalysisException:
        return None


def publish(spark: SparkSession, name: str, path: str, state: str = "") -> None:
    """Make ``path`` the current output of ``name``. ``state`` tells what it was made from."""
    last = current(spark, name)
    row = (last["number"] + 1 if last else 1, path, state)
    spark.createDataFrame([row], _ROW).coalesce(1).write.mode("append").parquet(_log(spark, name))


def files_state(spark: SparkSession, *paths: str) -> str:
    """A digest that changes whenever a file of these tables is added, removed or rewritten.

    The file system lists names, sizes and times; no file is opened and no Spark job runs.
    """
    digest = hashlib.sha256()
    for path in paths:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(folder, True)
        found = []
        while files.hasNext():
            file = files.next()
            found.append(f"{file.getPath()} {file.getLen()} {file.getModificationTime()}")
        digest.update("\n".join([path, *sorted(found), ""]).encode())
    return digest.hexdigest()
