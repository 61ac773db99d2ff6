"""Jobs over a folder of Parquet tables: documents, pages and embeddings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketyard.llm.code_search import nearest_codes, sign_code
from ticketyard.llm.common_lines import drop_common_lines
from ticketyard.llm.encoding import encoding_digests
from ticketyard.llm.language_model import score_documents
from ticketyard.llm.near_duplicates import near_duplicates
from ticketyard.llm.near_vectors import near_vectors
from ticketyard.llm.packing import pack_documents
from ticketyard.llm.page_text import extract_text
from ticketyard.llm.repeated_text import remove_repeats
from ticketyard.llm.toxicity import score_toxicity
from ticketyard.llm.web_archives import archive_pages
from ticketyard.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all documents' tokens in sequences of 1024."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded."""
    return encoding_digests(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle_words=3, percent=85).select("doc_id", "n_shingles", "component_id", "kept")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once repeated 100-byte strings are removed."""
    cut = remove_repeats(read_table(spark, folder, "documents"), length=100)
    removed = F.col("n_bytes") - F.octet_length("kept")
    return cut.select("doc_id", "n_bytes", removed.cast("long").alias("n_removed"), "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probabilities of all documents; a tenth of them, by their id, isn't learned from."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return score_documents(read_table(spark, folder, "documents"), held_out)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all pages after a round trip through WARC archives."""
    return archive_pages(read_table(spark, folder, "pages")).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return extract_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of all documents; a fifth of them, by their id, isn't learned from."""
    scored = score_toxicity(read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "labels"), fifth_held_out)
    return scored.select("doc_id", "held_out", "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))


def fifth_held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string")) % 5 == 0


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more."""
    return near_vectors(read_table(spark, folder, "embeddings"), cosine=0.95)


def nearest_vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest sign codes of every twentieth embedding, by its id."""
    codes = read_table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), sign_code("embedding").alias("code"))
    return nearest_codes(codes.where("id % 20 = 0"), codes, k=10)


def documents_without_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once lines of five or more documents are dropped."""
    rest = drop_common_lines(read_table(spark, folder, "documents"), min_length=40, min_documents=5)
    return rest.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
