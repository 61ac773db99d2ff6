"""Turn raw documents into packed training sequences.

Each stage takes (spark, documents, folder of tables) and returns the documents
that it keeps; the last one returns the places of their tokens in sequences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketyard.llm.near_duplicates import near_duplicates
from ticketyard.llm.packing import pack_documents
from ticketyard.llm.queries import fifth_held_out, tokenizer_file
from ticketyard.llm.repeated_text import remove_repeats
from ticketyard.sources.intermediate import stored
from ticketyard.llm.toxicity import score_toxicity
from ticketyard.sources.tables import read_table


def _rows(docs: DataFrame) -> DataFrame:
    """Documents with their other columns in `row`, where no name can clash, and a
    hash of the text that tells apart documents of equal ids."""
    others = F.struct(*[docs[f"`{c}`"].alias(c) for c in docs.columns if c not in ("doc_id", "text")])
    return docs.select("doc_id", "text", F.coalesce(F.xxhash64("text"), F.lit(0)).alias("text_key"), others.alias("row"))


def _restored(rows: DataFrame, columns: list[str], **new: Column) -> DataFrame:
    """The columns as they were, but for the new ones."""
    return rows.select(*[new[c].alias(c) if c in new else F.col(c if c in ("doc_id", "text") else f"row.`{c}`") for c in columns])


def _matched(rows: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Join results of an operator to the documents they belong to."""
    found = found.withColumnsRenamed({"doc_id": "id", "text_key": "key"})
    return rows.join(found, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")), how)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity score under 0.5. Null and empty texts stay."""
    scored = score_toxicity(_rows(docs), read_table(spark, sf_dir, "labels"), fifth_held_out)
    kept = scored.where("score < 0.5 or coalesce(text, '') = ''")
    return _restored(kept, docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles:
    that of smallest doc_id. Of repeated rows one stays; null and empty texts are
    like no other."""
    groups = near_duplicates(docs.select("doc_id", "text"), shingle_words=5, percent=80)
    kept = groups.where("kept").select("doc_id", F.coalesce("text_key", F.lit(0)).alias("text_key"))
    return _restored(_matched(_rows(docs), kept, "left_semi").dropDuplicates(["doc_id", "text"]), docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of 200 bytes or more that occur earlier.
    A character that is cut in part goes whole, and so do documents that lose
    all their text; those without text from the start stay."""
    cut = remove_repeats(docs.select("doc_id", "text"), length=200, whole_characters=True).where("n_spans > 0")
    rest = cut.select("doc_id", "text_key", F.col("kept").cast("string").alias("rest"))
    changed = _matched(_rows(docs), rest, "left").where("rest is null or trim(rest) <> ''")
    length = F.when(F.col("rest").isNull(), F.col("row.n_chars")).otherwise(F.length("rest")).cast("long")
    return _restored(changed, docs.columns, text=F.coalesce("rest", "text"), n_chars=length)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of the documents' tokens in sequences of 1024."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [("toxicity", drop_toxic), ("near duplicates", drop_near_duplicates), ("repeated passages", cut_repeats), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, each to what the one before has kept."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
