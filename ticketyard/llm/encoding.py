"""Encode whole documents with a word-end BPE vocabulary and decode them again."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketyard.llm.bpe import word_bpe


def encode_documents(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Each document's (doc_id, ids, decoded): its token ids as little-endian
    unsigned 32-bit integers, and the text that the ids decode to.

    `tokenizer` is the path of a vocabulary file that all executors can open.
    A null text counts as empty and has no ids; repeated rows stay repeated.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = word_bpe(tokenizer)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                found = [bpe.encode(text.as_py() or "") for text in part["text"]]
                ids, decoded = pa.array([f[0] for f in found], pa.binary()), pa.array([f[1] for f in found], pa.binary())
                yield pa.RecordBatch.from_arrays([part["doc_id"], ids, decoded.cast(pa.string())], ["doc_id", "ids", "decoded"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary, decoded string")


def encoding_digests(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Each document's token count with digests of its ids and decoded text."""
    return encode_documents(documents, tokenizer).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )
