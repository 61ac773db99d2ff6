"""Drop lines that many documents share: licence headers, menus, mail footers.

Lines are compared by a key without outer white space and with A-Z in lower
case. Spark explodes the keys of all lines, counts the distinct documents of each
and drops the lines of common keys everywhere but in one document. What is left
is put together by position. Only hashes, positions and counts are exploded and
grouped; texts themselves are shuffled once at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketyard.llm.ascii_text import WHITE_SPACE, lower_ascii
from ticketyard.sources.intermediate import stored


def _line_keys(texts: DataFrame, min_length: int) -> DataFrame:
    """(doc_id, text_key, position, high, low) of each line whose key is long
    enough; high and low are a hash of 128 bits."""
    lines = texts.select("doc_id", "text_key", F.posexplode(F.split("text", "\n")).alias("position", "line"))
    stripped = F.btrim("line", F.lit(WHITE_SPACE))
    long = lines.select("doc_id", "text_key", "position", stripped.alias("key")).where(F.length("key") >= min_length)
    key = lower_ascii(F.col("key"))
    return long.select("doc_id", "text_key", "position", F.xxhash64(key).alias("high"), F.xxhash64(F.lit(1), key).alias("low"))


def _without(lines: Column, dropped: Column) -> Column:
    """The lines whose positions aren't in the sorted array `dropped`: the runs
    before each dropped line, and the one after the last."""

    def run_before(position: Column, i: Column) -> Column:
        start = F.coalesce(F.get(dropped, i - 1), F.lit(-1)) + 2
        return F.slice(lines, start, position - start + 1)

    last = F.element_at(dropped, -1)
    return F.concat(F.flatten(F.transform(dropped, run_before)), F.slice(lines, last + 2, F.size(lines)))


def drop_common_lines(documents: DataFrame, min_length: int = 40, min_documents: int = 5) -> DataFrame:
    """(doc_id, text, n_lines, n_dropped): each document without the lines whose
    key has `min_length` characters or more and is found in `min_documents`
    documents or more. The document of largest doc_id among them keeps its lines.

    Lines end at line feeds; a null or empty text is one empty line, and n_lines
    counts the lines before any is dropped. A document without an id adds nothing
    to the counts, but loses common lines like any other. Repeated rows are one
    document, and each gives a row. Other columns of the input don't matter.
    """
    text = F.coalesce("text", F.lit(""))
    texts = documents.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_key"))
    keys = _line_keys(texts, min_length)
    counts = keys.groupBy("high", "low").agg(F.count_distinct("doc_id").alias("documents"), F.max("doc_id").alias("keeper"))
    # Stored tables have a known size, by which Spark broadcasts them or not.
    common = stored(counts.where(F.col("documents") >= min_documents).select("high", "low", "keeper"), "common-lines")
    lost = keys.join(common, ["high", "low"]).where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
    positions = lost.groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("key")).agg(F.array_sort(F.collect_set("position")).alias("dropped"))
    # Positions are small beside texts: hashing them spares holding and sorting texts.
    positions = stored(positions, "dropped-lines").hint("shuffle_hash")
    joined = texts.join(positions, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")), "left")
    # As rows of an inner table the lines are split once, not once for each use.
    split = joined.select("doc_id", "text", "dropped", F.inline(F.array(F.struct(F.split("text", "\n").alias("lines")))))
    rest = F.array_join(_without(F.col("lines"), F.col("dropped")), "\n")
    return split.select(
        "doc_id",
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(rest).alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )
