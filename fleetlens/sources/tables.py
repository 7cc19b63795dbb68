"""Readers for the landed tables, always with a declared schema."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetlens.schema import TABLE_SCHEMAS

#: Points that one task sorts at a time: about 250 MB in memory.
ROWS_PER_TASK = 250_000


def parts_for(spark: SparkSession, rows: int) -> tuple[int, ...]:
    """The number of partitions for a repartition of so many points; none if the session's number is enough."""
    wanted = -(-rows // ROWS_PER_TASK)
    return (wanted,) if wanted > int(spark.conf.get("spark.sql.shuffle.partitions")) else ()


def table_path(base_dir: str, name: str) -> str:
    """Location of a landed table under a data folder."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed table (``otel_metrics``, ``scrapes``, ``scrape_targets``, ``otlp_requests``)."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_or_empty(spark: SparkSession, schema: StructType, location: str) -> DataFrame:
    """Parquet at ``location`` with ``schema``; an empty frame when nothing has been written there yet."""
    try:
        return spark.read.schema(schema).parquet(location)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def has_date_folders(spark: SparkSession, location: str) -> bool:
    """Whether a table already lies in one folder per date."""
    place = spark._jvm.org.apache.hadoop.fs.Path(f"{location}/date=*")
    return bool(place.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(place))


def read_metrics_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "otel_metrics")


def spread(df: DataFrame) -> DataFrame:
    """Spread a table that arrives in fewer splits than the cluster has cores.

    Landed text tables can be a handful of files, each one split; parsing
    them is CPU-bound, so a round-robin repartition to the default
    parallelism pays for itself. Large inputs already have more splits and
    are left alone.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
