"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ticketyard.session import new_run_folder


def stored(df: DataFrame, label: str, *parts: str) -> DataFrame:
    """Write a table to the shared folder and read it back, so that it is
    computed once and survives the loss of executors. With ``parts``, reads for one
    value of these columns skip the other rows."""
    path = new_run_folder(df.sparkSession, label)
    df.write.partitionBy(*parts).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
