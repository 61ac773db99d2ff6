"""Score documents with a word-level backoff automaton.

The states are the words of the training texts. From a state, an arc leads on
for each word that followed it in training; all other words take the failure
arc to the root, whose arcs are single words with additive smoothing. A text is
read once from left to right: its last word is the state, and the weights of
the arcs taken add up to its log-probability.

The automaton grows with the corpus, so no task holds all of it. Documents are
dealt into chunks. Each chunk sends the pairs of words it contains to the tasks
that count them, and gets back just the arcs that its own texts can take.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketyard.llm.wordhash import mix, slices, utf8, words

CHUNK_BYTES = 12 << 20
BEGIN, END = np.uint64(0x1B873593CC9E2D51), np.uint64(0x52DCE729E6546B64)
DISCOUNT = 0.75
PRIOR = 0.1
#: Bytes of a hash that tell the successors of one state apart.
PAIR_BYTES = 6


def _tokens(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes of all texts with END after each, and where texts begin."""
    data, offsets = utf8(column)
    found, counts = [], []
    for first, last in slices(offsets):
        at = offsets[first : last + 1]
        hashes, before = words(data[at[0] : at[-1]], at - at[0])
        found.append(np.insert(hashes, before[1:], END))
        counts.append(np.diff(before) + 1)
    if not found:
        return np.zeros(0, dtype=np.uint64), np.zeros(1, dtype=np.int64)
    return np.concatenate(found), np.concatenate(([0], np.cumsum(np.concatenate(counts))))


def _shard(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Equal ranges of hash values, so that sorted hashes stay together."""
    return ((hashes >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def _planes(values: np.ndarray, width: int) -> bytes:
    """The low `width` bytes of unsigned integers, all first bytes first: small
    counts then compress to little."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1)[:, :width].T).tobytes()


def _values(data: bytes, width: int) -> np.ndarray:
    out = np.zeros((len(data) // width, 8), dtype=np.uint8)
    out[:, :width] = np.frombuffer(data, dtype=np.uint8).reshape(width, -1).T
    return out.view(np.int64)[:, 0]


def _vocabulary(shards: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, _ = _tokens(batch["text"])
            found = np.unique(tokens)
            bounds = np.searchsorted(_shard(found, shards), np.arange(shards + 1))
            rows = [(s, found[a:b].tobytes()) for s, (a, b) in enumerate(zip(bounds, bounds[1:])) if b > a]
            yield pa.RecordBatch.from_arrays(
                [pa.array([s for s, _ in rows], pa.int64()), pa.array([len(tokens)] + [0] * (len(rows) - 1) if rows else [], pa.int64()), pa.array([d for _, d in rows], pa.binary())],
                ["shard", "n", "data"],
            )

    return run


def _distinct(table: pa.Table) -> pa.Table:
    found = np.unique(np.concatenate([np.frombuffer(d, dtype=np.uint64) for d in table["data"].to_pylist()]))
    return pa.table({"n": [int(sum(table["n"].to_pylist()))], "v": [len(found)]})


def _pairs(tokens: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The different (state, word) pairs in order of their states, the state of
    each, which pair every token makes, and the state before every token."""
    states = np.concatenate(([BEGIN], tokens[:-1]))[: len(tokens)]
    states[begins[:-1]] = BEGIN
    pairs, first, which = np.unique(mix(states * np.uint64(0x2545F4914F6CDD1D) + tokens), return_index=True, return_inverse=True)
    order = np.argsort(states[first], kind="stable")
    place = np.empty(len(order), dtype=np.int64)
    place[order] = np.arange(len(order))
    return pairs[order], states[first][order], place[which], states


def _ask(shards: int):
    def run(key: tuple, table: pa.Table) -> pa.Table:
        tokens, begins = _tokens(table["text"])
        pairs, owners, which, _ = _pairs(tokens, begins)
        taught = np.repeat(~table["held_out"].to_numpy(), np.diff(begins))
        counts = np.bincount(which[taught], minlength=len(pairs)).astype(np.uint32)
        states, first = np.unique(owners, return_index=True)
        sizes = np.diff(np.append(first, len(owners))).astype(np.uint32)
        at = np.searchsorted(_shard(states, shards), np.arange(shards + 1))
        ends = np.append(first, len(owners))[at]
        rows = [s for s in range(shards) if at[s + 1] > at[s]]

        def parts(values: np.ndarray, bounds: np.ndarray, width: int) -> pa.Array:
            return pa.array([_planes(values[bounds[s] : bounds[s + 1]], width) for s in rows], pa.binary())

        return pa.table({
            "shard": pa.array(rows, pa.int64()), "chunk": pa.array([key[0].as_py()] * len(rows), pa.int64()),
            "states": parts(states, at, 8), "sizes": parts(sizes, at, 4), "pairs": parts(pairs, ends, PAIR_BYTES), "counts": parts(counts, ends, 4),
        })

    return run


def _answer(table: pa.Table) -> pa.Table:
    """Counts of all asked pairs and states, each chunk's in the order it sent."""

    def joined(name: str, width: int) -> tuple[np.ndarray, np.ndarray]:
        parts = [_values(d, width) for d in table[name].to_pylist()]
        return np.concatenate(parts), np.cumsum([0] + [len(p) for p in parts])

    states, by_state = joined("states", 8)
    pairs, by_pair = joined("pairs", PAIR_BYTES)
    _, state = np.unique(states, return_inverse=True)
    sizes = joined("sizes", 4)[0]
    full = mix(np.repeat(states, sizes).view(np.uint64)) + pairs.view(np.uint64)
    _, first, pair = np.unique(full, return_index=True, return_inverse=True)
    counts = np.bincount(pair, weights=joined("counts", 4)[0]).astype(np.int64)
    owner = np.repeat(state, sizes)[first]
    uses = np.bincount(owner, weights=counts).astype(np.int64)[state]
    follow = np.bincount(owner, weights=counts > 0).astype(np.int64)[state]
    counts = counts[pair]

    def parts(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
        return pa.array([_planes(values[a:b], 5) for a, b in zip(bounds, bounds[1:])], pa.binary())

    return pa.table({"to": table["chunk"], "from": table["shard"], "counts": parts(counts, by_pair), "uses": parts(uses, by_state), "follow": parts(follow, by_state)})


def _read(total: int, distinct: int):
    def run(table: pa.Table, arcs: pa.Table) -> pa.Table:
        tokens, begins = _tokens(table["text"])
        pairs, owners, which, states = _pairs(tokens, begins)
        arcs = arcs.sort_by("from")
        counts, uses, follow = (np.concatenate([_values(d, 5) for d in arcs[c].to_pylist()]) for c in ("counts", "uses", "follow"))
        known = np.unique(owners)
        state = np.searchsorted(known, states)
        # Every word is also the state before its successor, and as many texts end as begin.
        single = uses[np.searchsorted(known, np.where(tokens == END, BEGIN, tokens))]
        root = (single + PRIOR) / (total + PRIOR * (distinct + 1))
        use = np.maximum(uses[state], 1)
        failure = np.where(uses[state] > 0, DISCOUNT * follow[state] / use, 1.0)
        arc = np.maximum(counts[which] - DISCOUNT, 0) / use
        scores = np.log10(arc + failure * root)
        return pa.table({
            "doc_id": table["doc_id"], "held_out": table["held_out"], "n_tokens": pa.array(np.diff(begins)),
            "n_known": pa.array(np.add.reduceat((single > 0).astype(np.int64), begins[:-1])), "train_tokens": pa.array(np.full(len(table), total)),
            "base_score": pa.array(np.add.reduceat(np.log10(root), begins[:-1])), "score": pa.array(np.add.reduceat(scores, begins[:-1])),
        })

    return run


def score_documents(documents: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probabilities of all whole texts, learned from those not `held_out`:
    (doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score).

    Tokens are the words (A-Z as a-z) and one end. `base_score` takes every
    token alone, with 0.1 added to its count and one unknown word allowed for;
    `score` is the automaton's, with absolute discounting by 0.75. Null texts
    count as empty: one end. Repeated rows count and are scored each. Without
    training texts every token is unknown.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(held_out, F.lit(True)).alias("held_out"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks, shards = total // CHUNK_BYTES + 1, total // (3 * CHUNK_BYTES) + 6
    words_of = texts.where("not held_out").select("text").mapInArrow(_vocabulary(shards), "shard long, n long, data binary")
    sums = words_of.groupBy("shard").applyInArrow(_distinct, "n long, v long").agg(F.sum("n"), F.sum("v")).first()

    held = texts.withColumn("chunk", F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(chunks))).groupBy("chunk")
    asked = held.applyInArrow(_ask(shards), "shard long, chunk long, states binary, sizes binary, pairs binary, counts binary")
    arcs = asked.groupBy("shard").applyInArrow(_answer, "to long, from long, counts binary, uses binary, follow binary")
    return held.cogroup(arcs.groupBy("to")).applyInArrow(
        _read(sums[0] or 0, sums[1] or 0),
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )
