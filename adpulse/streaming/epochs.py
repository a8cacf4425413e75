"""Replay-safe per-epoch outputs for ``foreachBatch`` jobs.

Each micro-batch (epoch) writes its results into its own ``epoch=N``
partition with dynamic partition overwrite. Re-running an epoch after a
failure rewrites the same partition, so it can never double count; readers
combine the partitions with the original table. Spark's commit protocol moves
a partition into place only when the write commits, so readers never see a
half-written epoch.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException


def write_epoch(df: DataFrame, path: str, epoch: int, by: tuple[str, ...] = ()) -> None:
    """Write one epoch of an output; ``by`` names columns whose values later reads select."""
    (
        df.withColumn("epoch", F.lit(epoch).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("epoch", *by)
        .parquet(path)
    )


def no_rows(spark: SparkSession, schema: str) -> DataFrame:
    """An empty table that Spark knows to be empty, so that plans leave out joins and unions with it."""
    columns = [F.lit(None).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(schema)]
    return spark.range(1).select(*columns).limit(0)


def output_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything was ever written to ``path``; other read errors are raised."""
    try:
        spark.read.schema("epoch BIGINT").parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def read_epochs(
    spark: SparkSession, path: str, schema: str, before: int | None = None, written_after: str | None = None
) -> DataFrame:
    """All committed epochs of an output (``before`` keeps epochs < before).

    An output that was never written is empty. ``written_after`` names an output that is
    written after this one: if it exists and this one does not, state was lost, and the
    read fails instead of giving nothing.
    """
    if not output_exists(spark, path):
        if written_after and output_exists(spark, written_after):
            raise FileNotFoundError(f"{path} is missing although {written_after} was written after it")
        return no_rows(spark, f"{schema}, epoch BIGINT")
    df = spark.read.schema(f"{schema}, epoch BIGINT").parquet(path)
    if before is not None:
        df = df.where(F.col("epoch") < before)
    return df


def write_epochs(outputs: list[tuple], epoch: int) -> None:
    """Write independent outputs (rows, path, and columns to part by, if any) of one epoch as concurrent Spark jobs.

    Each output is its own job; running them from a thread pool lets the
    scheduler overlap them. The first failure is raised, failing the batch,
    and a replay rewrites every output's partition.
    """
    if len(outputs) == 1:
        write_epoch(*outputs[0][:2], epoch, *outputs[0][2:])
        return
    with ThreadPoolExecutor(max_workers=len(outputs)) as pool:
        futures = [pool.submit(write_epoch, *out[:2], epoch, *out[2:]) for out in outputs]
        for f in futures:
            f.result()
