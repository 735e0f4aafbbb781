"""Location tables in a JDBC database.

Connection details come from the environment, never from code:
TREMORLAKE_JDBC_URL, TREMORLAKE_JDBC_USER and TREMORLAKE_JDBC_PASSWORD (an
optional TREMORLAKE_JDBC_DRIVER names the driver class).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.schemas import LOCATION_COLUMNS

ENV_URL = "TREMORLAKE_JDBC_URL"
ENV_USER = "TREMORLAKE_JDBC_USER"
ENV_PASSWORD = "TREMORLAKE_JDBC_PASSWORD"
ENV_DRIVER = "TREMORLAKE_JDBC_DRIVER"


def connection_options(env=None) -> dict[str, str]:
    """JDBC options from the environment; the URL is required."""
    env = os.environ if env is None else env
    if not env.get(ENV_URL):
        raise RuntimeError(f"set {ENV_URL} (and {ENV_USER}, {ENV_PASSWORD}) to reach the location database")
    opts = {"url": env[ENV_URL]}
    if env.get(ENV_USER):
        opts["user"] = env[ENV_USER]
    if env.get(ENV_PASSWORD):
        opts["password"] = env[ENV_PASSWORD]
    if env.get(ENV_DRIVER):
        opts["driver"] = env[ENV_DRIVER]
    return opts


def scan_jdbc(
    spark: SparkSession,
    table: str,
    lo: int | None = None,
    hi: int | None = None,
    partitions: int = 1,
    env=None,
) -> DataFrame:
    """Read a location table, whole or with lo <= event_id < hi.

    With `partitions` > 1 and a range, Spark splits the read into id strides on
    event_id; the strides tile the range, so no row is read twice or missed. The
    range itself is a DataFrame filter that Spark pushes into each query's WHERE.
    """
    reader = spark.read.format("jdbc").options(**connection_options(env)).option("dbtable", table)
    if partitions > 1 and lo is not None and hi is not None:
        reader = (
            reader.option("partitionColumn", "event_id")
            .option("lowerBound", str(lo))
            .option("upperBound", str(hi))
            .option("numPartitions", str(partitions))
        )
    df = reader.load()
    if lo is not None:
        df = df.where(F.col("event_id") >= F.lit(lo))
    if hi is not None:
        df = df.where(F.col("event_id") < F.lit(hi))
    return df.select(*LOCATION_COLUMNS)


def sink_jdbc(locations: DataFrame, table: str, env=None, batch_size: int = 10000) -> None:
    """Create `table` and fill it with every row; fails, leaving it unchanged, if it exists."""
    (
        locations.select(*LOCATION_COLUMNS)
        .write.format("jdbc")
        .options(**connection_options(env))
        .option("dbtable", table)
        .option("batchsize", str(batch_size))
        .mode("errorifexists")
        .save()
    )
