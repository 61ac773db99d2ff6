"""The staging table as the loads see it: empty text counts as NULL."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketyard.functions.text import empty_as_null
from ticketyard.schemas import STAGING_TEXT_FIELDS


def normalized(raw: DataFrame) -> DataFrame:
    """Staged rows with every empty text field turned into NULL. No trimming
    or case folding: values compare exactly as staged."""
    return raw.select(
        *[empty_as_null(c).alias(c) for c in STAGING_TEXT_FIELDS],
        F.col("row_number"),
        F.col("load_timestamp"),
    )
