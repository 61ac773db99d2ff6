"""Operators on documents against plain versions of what they compute."""

from __future__ import annotations

import math
import os
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ticketyard.llm import language_model, near_duplicates, packing, repeated_text, toxicity, wordhash
from ticketyard.llm.bpe import byte_bpe
from ticketyard.llm.encoding import encode_documents


def words_of(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower)


def test_near_duplicates_match_all_pairs(documents, rows):
    sets = []
    for _, text in rows:
        words = words_of(text)
        sets.append({tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    expected = Counter()
    for i, (doc_id, _) in enumerate(rows):
        ids = [r[0] for r, g in zip(rows, group) if g == group[i] and r[0] is not None]
        least = min(ids) if ids else None
        expected[doc_id, len(sets[i]), least, doc_id == least] += 1
    found = near_duplicates.near_duplicates(documents, 3, 85).select("doc_id", "n_shingles", "component_id", "kept").collect()
    assert Counter(map(tuple, found)) == expected


def test_near_duplicates_at_the_threshold_share_a_band():
    """Sketches of sets with exactly 80 % in common, by how often registers agree."""
    rng = np.random.default_rng(3)
    agree = []
    for _ in range(200):
        values = rng.integers(0, 1 << 63, 1000, dtype=np.uint64)
        agree.append((near_duplicates.sketch(values[:900]) == near_duplicates.sketch(values[100:])).mean())
    width = near_duplicates.band_width(80)
    assert (1 - np.mean(agree) ** width) ** (near_duplicates.REGISTERS // width) < 2e-5


@pytest.mark.parametrize("chunk", [8 << 20, 4096])
def test_repeats_match_every_window(documents, rows, chunk, monkeypatch):
    monkeypatch.setattr(repeated_text, "CHUNK_BYTES", chunk)
    monkeypatch.setattr(repeated_text, "SUFFIX_BYTES", chunk // 8)
    seen, expected = set(), Counter()
    texts = {(math.inf if i is None else i, t) for i, t in rows}
    kept = {}
    for doc_id, text in sorted(texts, key=lambda r: r[0]):
        raw = (text or "").encode()
        gone = np.zeros(len(raw), dtype=bool)
        for p in range(len(raw) - 99):
            window = raw[p : p + 100]
            gone[p : p + 100] |= window in seen
            seen.add(window)
        kept[doc_id, text] = np.frombuffer(raw, dtype=np.uint8)[~gone].tobytes()
    for doc_id, text in rows:
        expected[doc_id, len((text or "").encode()), kept[math.inf if doc_id is None else doc_id, text]] += 1
    found = repeated_text.remove_repeats(documents, 100).select("doc_id", "n_bytes", "kept").collect()
    assert Counter((r[0], r[1], bytes(r[2])) for r in found) == expected


def test_finding_repeats_needs_little_memory_beside_the_texts():
    # Random letters, made up for the test.
    letters = np.random.default_rng(3).integers(97, 123, 4_000_000, dtype=np.uint8).tobytes().decode()
    texts = [letters[i : i + 4_000] for i in range(0, len(letters), 4_000)]
    table = pa.table({"doc_id": np.arange(len(texts)), "text_key": np.arange(len(texts)), "text": texts})
    notes = pa.table({"to": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "key": pa.array([], pa.int64()), "data": pa.array([], pa.binary())})
    wordhash.powers.cache_clear()
    tracemalloc.start()
    try:
        asked = repeated_text._ask(200, 6)((pa.scalar(0),), table, notes)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert asked.num_rows == 6 and peak < 40_000_000


def test_portions_keep_all_rows_in_order(monkeypatch):
    monkeypatch.setattr(wordhash, "PORTION_BYTES", 10)
    batch = pa.RecordBatch.from_pydict({"text": ["abcdef", None, "", "ghijklmnopqrstu", "é", "vw"], "n": list(range(6))})
    found = list(wordhash.portions([batch, batch.slice(0, 0), batch.slice(3)]))
    assert [r for b in found for r in b.to_pylist()] == batch.to_pylist() + batch.slice(3).to_pylist()
    assert len(found) > 2 and all(b.num_rows == 1 or sum(len((x or "").encode()) for x in b["text"].to_pylist()) <= 10 for b in found)


def test_maximal_repeats_have_all_occurrences():
    found = dict(repeated_text.maximal_repeats(np.frombuffer(b"xabcde\xffyabcde\xffzabcd\xff", dtype=np.uint8), 4))
    assert {k: sorted(v) for k, v in found.items()} == {5: [1, 8], 4: [1, 8, 15]}


def test_language_model_matches_plain_counts(documents, rows):
    held = lambda doc_id: doc_id is None or doc_id % 4 == 0
    tokens = [(i, words_of(t) + ["</s>"]) for i, t in rows]
    single, pairs, follow = Counter(), Counter(), Counter()
    for doc_id, words in tokens:
        if not held(doc_id):
            single.update(words)
            pairs.update(zip(["<s>", *words], words))
    follow.update(a for a, _ in pairs)
    single["<s>"] = single["</s>"]
    total, distinct = sum(single.values()) - single["<s>"], len(single) - 1
    root = lambda w: (single[w] + 0.1) / (total + 0.1 * (distinct + 1))

    def arc(a: str, b: str) -> float:
        n = single[a]
        return (max(pairs[a, b] - 0.75, 0) / n + 0.75 * follow[a] / n * root(b)) if n else root(b)

    expected = Counter(
        (i, held(i), len(w), sum(single[x] > 0 for x in w), total, round(sum(math.log10(root(x)) for x in w), 6),
         round(sum(math.log10(arc(a, b)) for a, b in zip(["<s>", *w], w)), 6)) for i, w in tokens)
    found = language_model.score_documents(documents, F.col("doc_id") % 4 == 0).collect()
    assert Counter((*r[:5], round(r[5], 6), round(r[6], 6)) for r in found) == expected


def test_encoding_equals_the_tokenizers_library(documents, rows, tokenizers_folder):
    path = os.path.join(tokenizers_folder, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    expected = Counter()
    for doc_id, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected[doc_id, tuple(ids), library.decode(ids, skip_special_tokens=False)] += 1
    found = encode_documents(documents, path).collect()
    assert Counter((r[0], tuple(np.frombuffer(r[1], dtype="<u4").tolist()), r[2]) for r in found) == expected


@pytest.mark.parametrize("text", ["a  b \n c", " x", "x ", "<|endoftext|> y", "a\x1cb\x85c", "ΑΣ İ é", "  　x", "I'll   we've\r\n\r\n "])
def test_byte_encoding_of_odd_white_space(text, tokenizers_folder):
    path = os.path.join(tokenizers_folder, "byte_bpe_50k.json")
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(byte_bpe(path).encode(text), dtype="<u4").tolist() == expected


def test_packed_pieces_rebuild_every_document(documents, rows, tokenizers_folder):
    path = os.path.join(tokenizers_folder, "byte_bpe_50k.json")
    places = packing.pack(packing.token_pieces(documents.where("doc_id <> 3"), path, 64, 2), 64).toPandas()
    places = places.sort_values(["sequence_id", "offset"])
    ends = places.groupby("sequence_id")["length"].cumsum()
    assert (ends - places["length"] == places["offset"]).all() and ends.max() <= 64
    assert places["sequence_id"].nunique() <= 1.02 * places["length"].sum() / 64 + 2
    for doc_id, text in rows:
        if doc_id not in (None, 3):
            own = places[places["doc_id"] == doc_id].sort_values("piece")
            assert b"".join(own["ids"]) == byte_bpe(path).encode(text or "") + (2).to_bytes(4, "little")
            assert (own["length"].iloc[1:] == 64).all()


def test_packing_covers_every_length_of_many_short_documents():
    """Long sequences of short pieces need hundreds of configurations."""
    counts = np.zeros(2049)
    counts[1:400] = 3
    covered = np.zeros(2049)
    for held, amount in packing.configurations(counts).items():
        np.add.at(covered, list(held), amount)
    assert np.allclose(covered, counts, atol=1e-6)


def test_packing_an_empty_table(documents, tokenizers_folder):
    assert packing.pack_documents(documents.limit(0), os.path.join(tokenizers_folder, "byte_bpe_50k.json")).count() == 0


def test_toxicity_finds_unseen_forms_of_known_stems(spark):
    """Made-up insults: a stem with changing endings."""
    rng = np.random.default_rng(1)
    plain = [f"{a}{b}" for a in ("lor", "ips", "dol", "sit", "amet", "con") for b in ("a", "em", "ium", "or", "unt", "is")]

    def text(toxic: bool) -> str:
        words = rng.choice(plain, rng.integers(5, 120)).tolist()
        if toxic:
            words.insert(int(rng.integers(0, len(words))), "grumbl" + str(rng.choice(["o", "ix", "ard", "eth"])) + str(rng.choice(plain)))
        return " ".join(words)

    labels = rng.random(900) < 0.2
    rows = [(i, text(bool(t)), int(t)) for i, t in enumerate(labels)] + [(900, None, 0), (901, "", 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = toxicity.score_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic"), lambda i: i % 3 == 0)
    found = scored.where("held_out").join(table.select("doc_id", "toxic"), "doc_id").toPandas()
    assert ((found["score"] >= 0.5) == (found["toxic"] == 1)).mean() > 0.97
    assert scored.where("doc_id >= 900 and score < 0.5").count() == 2


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = toxicity.Network(3)
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}
    x, y, ones = rng.normal(size=(4, 6, 3)), np.array([0.0, 1, 1, 0]), np.ones(4)
    slopes = network.gradients(x, y, ones)
    loss = lambda: np.mean(np.logaddexp(0, network.logits(x)) - y * network.logits(x))
    for name, slope in slopes.items():
        at = (0,) * slope.ndim
        network.weights[name][at] += 1e-3
        high = loss()
        network.weights[name][at] -= 2e-3
        low = loss()
        network.weights[name][at] += 1e-3
        assert abs((high - low) / 2e-3 - slope[at]) < 1e-4, name


def test_empty_tables(documents):
    none = documents.limit(0)
    assert near_duplicates.near_duplicates(none).count() == 0
    assert repeated_text.remove_repeats(none).count() == 0
    assert language_model.score_documents(none, F.lit(False)).count() == 0
    assert len(toxicity.score(pa.array([], pa.string()), toxicity.Network(4), [np.zeros(1 << toxicity.BITS)] * 3)) == 0
