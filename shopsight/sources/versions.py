"""Tables that a job replaces as a whole, without a moment in which readers find none or half of one.

Every run writes a version of its own and then adds one line to the table's log,
which is a single file that appears at once. Readers take the version that the
log names last. A run that breaks off leaves the log, and so the table, as it
was. Older versions stay until whoever runs the job expires them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_version(df: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> None:
    """Make ``df`` the current version of the table in ``folder``.

    Rows of one partition are gathered in few files, and a large one is split.
    """
    name = uuid.uuid4().hex
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    df.write.partitionBy(*partition_by).parquet(f"{folder}/versions/{name}")
    df.sparkSession.range(1).select(F.lit(name).alias("name"), F.current_timestamp().alias("written_at")).write.mode(
        "append").parquet(f"{folder}/log")


def read_version(spark: SparkSession, folder: str) -> DataFrame:
    """The current version of the table in ``folder``."""
    name = spark.read.parquet(f"{folder}/log").agg(F.max_by("name", F.struct("written_at", "name"))).first()[0]
    return spark.read.parquet(f"{folder}/versions/{name}")
