"""Surrogate keys for new rows.

New rows get dense ids after the current maximum. Numbering is distributed:
rows are spread over hash buckets of their ordering key, numbered inside each
bucket, and shifted by the sizes of the buckets before them. Only the
per-bucket counts (one row per bucket) travel through a single task, so the
numbering never funnels the new rows themselves through one partition, and
the result does not depend on how the input happened to be partitioned."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ticketyard.session import shared_folder
from ticketyard.sources.intermediate import stored


def current_max(df: DataFrame, id_col: str) -> int:
    """Largest id in ``df`` (0 when empty). One scalar reaches the driver."""
    value = df.agg(F.max(id_col)).first()[0]
    return int(value) if value is not None else 0


def _buckets(spark: SparkSession) -> int:
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def with_dense_ids(
    df: DataFrame,
    id_col: str,
    after: int,
    order_by: list[str | Column],
    buckets: int | None = None,
    together: str | None = None,
) -> DataFrame:
    """Add ``id_col`` numbering the rows after+1, after+2, ... .

    ``order_by`` should identify a row (e.g. the natural key), which makes
    the ids repeatable across recomputation. Among rows with the same value in
    the column ``together`` the ids ascend in that order."""
    spark = df.sparkSession
    shared_folder(spark)
    df = df.checkpoint()  # read twice below, computed once
    n_buckets = buckets or _buckets(spark)
    cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    key_hash = F.xxhash64(*[F.coalesce(c.cast("string"), F.lit("\u0000")) for c in ([F.col(together)] if together else cols)])
    bucket = F.pmod(key_hash, F.lit(n_buckets))
    numbered = df.withColumn("_bucket", bucket).withColumn(
        "_rank", F.row_number().over(Window.partitionBy("_bucket").orderBy(*cols))
    )
    sizes = df.groupBy(bucket.alias("_bucket")).agg(F.count("*").alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_size").over(
                Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select("_bucket", "_offset")
    # offsets has at most n_buckets rows: a proven bound, so broadcast it
    return (
        numbered.join(F.broadcast(offsets), "_bucket")
        .withColumn(id_col, (F.lit(after) + F.col("_offset") + F.col("_rank")).cast("long"))
        .drop("_bucket", "_rank", "_offset")
    )


def stored_with_ids(df: DataFrame, id_col: str, after: int) -> DataFrame:
    """Store the rows and number them after+1, after+2, ... by their places in the
    stored files. Wide rows are written once and never shuffled for it; which row
    gets which id depends on how they were partitioned."""
    place = [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")]
    placed = stored(df, id_col).select("*", *place)
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("_file").agg(F.count("*").alias("_size")).select("_file", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    # one row for each file
    numbered = placed.join(F.broadcast(offsets), "_file")
    return numbered.select((F.lit(after + 1) + F.col("_offset") + F.col("_row")).cast("long").alias(id_col), *df.columns)
