"""Run context: the shared folder for intermediate tables, the acting user
and the run clock."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir`` (or, when
    that setting is absent, the SparkContext's checkpoint folder).

    Warehouses created for a run and lineage cuts live here, never in a
    machine-local temporary folder."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getConf().get(CHECKPOINT_SETTING, None)
    if folder:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(folder)
        return folder.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError(
        f"{CHECKPOINT_SETTING} is not set; name a shared folder that all executors can reach"
    )


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared folder."""
    return f"{shared_folder(spark)}/ticketyard/{label}-{uuid.uuid4().hex[:12]}"


def acting_user(spark: SparkSession) -> str:
    """The user recorded in audit rows written by loads."""
    return spark.sparkContext.sparkUser()


def as_timestamp(value: str | dt.datetime | dt.date) -> dt.datetime:
    """Accept '2023-08-07 10:00:00', a date or a datetime as a wall-clock time."""
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(value)
