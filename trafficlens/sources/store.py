"""Tables that jobs keep between runs.

Each run may be stopped at any moment and started again: rows are appended by
key, and a table is replaced by writing a new version and then adding one row
to the list of versions, so readers see the old table or the new one.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficlens.session import checkpoint_dir

VERSIONS = "version long, folder string"


def new_path(spark: SparkSession, name: str) -> str:
    """A path of this run for a table, under the session's checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/tables/{name}-{uuid.uuid4().hex}"


def written(rows: DataFrame, name: str) -> DataFrame:
    """The rows as stored in a new table of this run.  Jobs that read them many
    times then neither make them again nor plan how they were made."""
    path = new_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def read_stored(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The Parquet table at ``path``; empty if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def add_missing(rows: DataFrame, path: str, key: str = "id") -> None:
    """Append the rows whose key isn't in the table at ``path`` yet."""
    stored = read_stored(rows.sparkSession, path, rows.schema).select(key)
    rows.join(stored, key, "left_anti").select(*rows.columns).write.mode("append").parquet(path)


def _latest(spark: SparkSession, path: str) -> tuple[int, str | None]:
    row = read_stored(spark, f"{path}/versions", VERSIONS).orderBy(F.desc("version"), "folder").first()
    return (row["version"], row["folder"]) if row else (0, None)


def replace_table(rows: DataFrame, path: str) -> DataFrame:
    """Make ``rows`` the content of the table at ``path`` and return it as
    stored.  Earlier versions stay on disk."""
    spark = rows.sparkSession
    version, folder = _latest(spark, path)[0] + 1, uuid.uuid4().hex
    rows.write.parquet(f"{path}/{folder}")
    spark.createDataFrame([(version, folder)], VERSIONS).coalesce(1).write.mode("append").parquet(f"{path}/versions")
    return read_table(spark, path, rows.schema)


def read_table(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The latest version of a table written by ``replace_table``; empty if there is none."""
    folder = _latest(spark, path)[1]
    return spark.read.schema(schema).parquet(f"{path}/{folder}") if folder else spark.createDataFrame([], schema)
