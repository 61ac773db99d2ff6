"""The stages of the corpus pipeline on made-up documents, with columns whose
names operators use inside."""

from __future__ import annotations

import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long, key string, rest string, score double, held_out int, row string"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    rng = random.Random(2)
    path = str(tmp_path_factory.mktemp("corpus"))
    passage = sentence(rng, 50) + " é"
    base = sentence(rng, 200)
    texts = {i: sentence(rng, rng.randint(20, 80)) for i in range(60)}
    texts |= {i: f"{sentence(rng, 12)} grumblix {sentence(rng, 12)}" for i in range(60, 90)}  # marked as toxic
    texts |= {100: base, 101: base, 102: base + " more", 110: f"{sentence(rng, 60)} 1 {passage}ä tail", 111: f"\N{REPLACEMENT CHARACTER} {sentence(rng, 60)} 2 {passage}ö end"}
    texts |= {120: None, 121: "", 122: None}
    rows = [(i, t, "en", "s", len(t or ""), -i, "k", "r", 0.9, 5, "w") for i, t in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(60 <= i < 90)) for i in texts], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_keep_clean_documents_and_all_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    clean = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert clean.schema == docs.schema
    kept = {r.doc_id for r in clean.collect()}
    assert kept >= set(range(60)) | {100, 101, 102, 110, 111, 120, 121, 122} and len(kept & set(range(60, 90))) <= 2
    single = corpus_pipeline.drop_near_duplicates(spark, clean, folder)
    assert single.schema == docs.schema and {r.doc_id for r in single.collect()} == kept - {101, 102}
    cut = {r.doc_id: r for r in corpus_pipeline.cut_repeats(spark, single, folder).collect()}
    before = {r.doc_id: r for r in docs.collect()}
    assert set(cut) == kept - {101, 102}
    # ä and ö share their first byte, which goes with the passage, and so the whole ö.
    assert cut[111].text == before[111].text.split(" 2 ")[0] + " 2 end" and cut[111].n_chars == len(cut[111].text)
    assert all(cut[i] == before[i] for i in cut if i != 111)


def test_last_stage_places_every_document(spark, folder, tokenizers_folder):
    placed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in placed.select("doc_id").distinct().collect()} >= set(range(60)) | {100, 110, 111, 120, 121, 122}
