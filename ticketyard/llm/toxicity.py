"""Toxicity of documents by a bidirectional recurrent network over all windows.

Each word comes with what the word itself and the character runs in it say
about toxicity: log-odds learned from labelled documents. A gated recurrent
network reads a window of words in both directions, attention pools its states
into one score, and the highest of all overlapping windows scores the document.
The network is trained in numpy, always on the window that it finds worst.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketyard.sources.intermediate import stored
from ticketyard.llm.wordhash import EXACT, SLICE_BYTES, mix, portions, powers, slices, utf8, words

WINDOW, STEP = 32, 16
HIDDEN = 8
RUNS = (5, 7)
BITS = 20
SUPPORT = 3.0

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[9:14] = 32


def _keys(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]]:
    """For slices of texts: table slots of the words, the number of words before
    each text, and for each run length the slots of all runs of bytes with the
    place where each word's runs begin. A run may include the space on either
    side of a word; slot 0 stands for runs over several words."""
    data, offsets = utf8(pc.binary_join_element_wise(pa.scalar(" "), pc.fill_null(column.cast(pa.string()), ""), pa.scalar(" " * max(RUNS)), ""))
    for first, last in slices(offsets):
        at = offsets[first : last + 1] - offsets[first]
        own = _FOLD[data[offsets[first] : offsets[last]]]
        hashes, before = words(own, at)
        space = own == 32
        begins = np.flatnonzero(space[:-1] & ~space[1:])
        power, inverse = powers(1 << max(SLICE_BYTES.bit_length() - 1, len(own).bit_length()))
        sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(EXACT[own] * power[: len(own)], dtype=np.uint64)))
        spaces = np.concatenate(([0], np.cumsum(space)))
        runs = []
        for k in RUNS:
            slots = (mix((sums[k:] - sums[:-k]) * inverse[: len(sums) - k]) >> np.uint64(64 - BITS)).astype(np.int64)
            slots[spaces[k - 1 : -1] > spaces[1 : len(spaces) - k + 1]] = 0  # it reaches over a space
            runs.append((slots, begins))
        yield (hashes >> np.uint64(64 - BITS)).astype(np.int64), before, runs


def _odds(toxic: np.ndarray, clean: np.ndarray, share: float) -> np.ndarray:
    """Log-odds of a document with a word or run, drawn to 0 where few have it."""
    return (np.log((toxic + SUPPORT * share) / (clean + SUPPORT * (1 - share))) - np.log(share / (1 - share))).astype(np.float32)


def _inputs(slots: np.ndarray, runs: list[tuple[np.ndarray, np.ndarray]], tables: list[np.ndarray]) -> np.ndarray:
    """A row for each word, and one of zeros for places without a word."""
    out = np.zeros((len(slots) + 1, 2 + len(runs)), dtype=np.float32)
    if len(slots):
        out[:-1, 0], out[:-1, 1] = 1, tables[0][slots]
        for column, ((found, begins), table) in enumerate(zip(runs, tables[1:]), 2):
            out[:-1, column] = np.maximum.reduceat(table[found], begins)
    return out


def _windows(before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of all overlapping windows, and the first window of each text."""
    counts = np.diff(before)
    n = np.maximum(1, -(-(counts - (WINDOW - STEP)) // STEP))
    firsts = np.concatenate(([0], np.cumsum(n)))
    text = np.repeat(np.arange(len(n)), n)
    place = (np.arange(firsts[-1]) - firsts[text])[:, None] * STEP + np.arange(WINDOW)
    return np.where(place < counts[text, None], before[text, None] + place, before[-1]), firsts[:-1]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Network:
    """Two gated recurrent layers, one for each direction, with attention."""

    def __init__(self, inputs: int, seed: int = 6):
        random = np.random.default_rng(seed)
        self.weights = {}
        for side in "fb":
            self.weights[f"x{side}"] = random.normal(0, 0.4, (inputs, 3 * HIDDEN))
            self.weights[f"h{side}"] = random.normal(0, 0.2, (HIDDEN, 3 * HIDDEN))
            self.weights[f"b{side}"] = np.zeros(3 * HIDDEN)
        self.weights |= {"attend": random.normal(0, 0.2, 2 * HIDDEN), "out": random.normal(0, 0.4, 2 * HIDDEN), "bias": np.full(1, -1.0)}
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def _read(self, x: np.ndarray, side: str, keep: list | None) -> np.ndarray:
        """States after each step; x is (steps, windows, inputs)."""
        w, n = self.weights, HIDDEN
        given = x @ w[f"x{side}"] + w[f"b{side}"]
        state, out = np.zeros((x.shape[1], n), dtype=np.float32), np.empty((*x.shape[:2], n), dtype=np.float32)
        for t in range(len(x)) if side == "f" else range(len(x) - 1, -1, -1):
            old = state @ w[f"h{side}"]
            gates = _sigmoid(given[t, :, : 2 * n] + old[:, : 2 * n])
            update, reset = gates[:, :n], gates[:, n:]
            new = np.tanh(given[t, :, 2 * n :] + reset * old[:, 2 * n :])
            if keep is not None:
                keep.append((t, state, update, reset, new, old[:, 2 * n :]))
            state = out[t] = new + update * (state - new)
        return out

    def logits(self, x: np.ndarray, kept: dict | None = None) -> np.ndarray:
        x = np.ascontiguousarray(x.transpose(1, 0, 2))
        steps = {side: [] if kept is not None else None for side in "fb"}
        states = np.concatenate([self._read(x, side, steps[side]) for side in "fb"], axis=2)
        weight = np.exp(states @ self.weights["attend"])
        weight /= weight.sum(axis=0)
        pooled = (weight[:, :, None] * states).sum(axis=0)
        if kept is not None:
            kept |= {"x": x, "steps": steps, "states": states, "weight": weight, "pooled": pooled}
        return pooled @ self.weights["out"] + self.weights["bias"]

    def gradients(self, x: np.ndarray, labels: np.ndarray, importance: np.ndarray) -> dict[str, np.ndarray]:
        kept: dict = {}
        error = (_sigmoid(self.logits(x, kept)) - labels) * importance / importance.sum()
        w, n, out = self.weights, HIDDEN, {}
        out["out"], out["bias"] = kept["pooled"].T @ error, error.sum(keepdims=True)
        pooled = error[:, None] * w["out"]
        inner = (kept["states"] * pooled).sum(axis=2)
        focus = kept["weight"] * (inner - (kept["weight"] * inner).sum(axis=0))
        out["attend"] = np.einsum("tb,tbh->h", focus, kept["states"])
        states = kept["weight"][:, :, None] * pooled + focus[:, :, None] * w["attend"]
        for i, side in enumerate("fb"):
            own, back = states[:, :, i * n : (i + 1) * n], np.zeros((x.shape[0], n), dtype=np.float32)
            out[f"x{side}"], out[f"h{side}"], out[f"b{side}"] = (np.zeros_like(w[f"{k}{side}"]) for k in "xhb")
            for t, state, update, reset, new, old in reversed(kept["steps"][side]):
                back = back + own[t]
                to_new = back * (1 - update) * (1 - new * new)
                to_update = back * (state - new) * update * (1 - update)
                to_reset = to_new * old * reset * (1 - reset)
                given = np.concatenate((to_update, to_reset, to_new), axis=1)
                before = np.concatenate((to_update, to_reset, to_new * reset), axis=1)
                out[f"x{side}"] += kept["x"][t].T @ given
                out[f"h{side}"] += state.T @ before
                out[f"b{side}"] += given.sum(axis=0)
                back = back * update + before @ w[f"h{side}"].T
        return out

    def train(self, x: np.ndarray, labels: np.ndarray, importance: np.ndarray, steps: int, memory: dict) -> None:
        """Steps of Adam on random batches."""
        random = np.random.default_rng(memory.setdefault("steps", 0))
        for _ in range(steps):
            memory["steps"] += 1
            batch = random.integers(0, len(x), 512)
            for name, slope in self.gradients(x[batch], labels[batch], importance[batch]).items():
                mean, square = memory.get(name, (0, 0))
                mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
                memory[name] = mean, square
                rate = 0.02 / (1 + memory["steps"] / 200)
                corrected = np.sqrt(square / (1 - 0.99 ** memory["steps"])) + 1e-8
                self.weights[name] = (self.weights[name] - rate * mean / (1 - 0.9 ** memory["steps"]) / corrected).astype(np.float32)


def fit(texts: pa.Array | pa.ChunkedArray, labels: np.ndarray, rounds: int = 4, steps: int = 120) -> bytes:
    """Learn the log-odds and the network from labelled texts. In each round the
    network finds the worst of all windows of each text and learns from it."""
    share = min(max(labels.mean(), 0.001), 0.999) if len(labels) else 0.5
    counts = np.zeros((1 + len(RUNS), 2, 1 << BITS), dtype=np.float32)
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    for i, toxic in enumerate(labels.astype(int).tolist()):
        for slots, _, runs in _keys(texts.slice(i, 1)):
            for table, found in zip(counts, [slots, *[r for r, _ in runs]]):
                table[toxic, np.unique(found)] += 1
    counts[1:, :, 0] = 0
    tables = [_odds(table[1], table[0], share) for table in counts]
    network, memory = Network(2 + len(RUNS)), {}
    inputs, starts, ends, owner, total = [], [], [], [], 0
    for i, toxic in enumerate(labels.astype(int).tolist()):
        for slots, before, runs in _keys(texts.slice(i, 1)):
            # What a document itself added to the counts must not speak for it.
            own = []
            for table, found in zip(counts, [slots, *[r for r, _ in runs]]):
                own.append(_odds(np.maximum(table[1, found] - toxic, 0), np.maximum(table[0, found] - (1 - toxic), 0), share))
            x = np.zeros((len(slots) + 1, 2 + len(RUNS)), dtype=np.float32)
            if len(slots):
                x[:-1, 0], x[:-1, 1] = 1, own[0]
                for column, ((_, begins), values) in enumerate(zip(runs, own[1:]), 2):
                    x[:-1, column] = np.maximum.reduceat(values, begins)
            n = len(_windows(before)[0])
            inputs.append(x.astype(np.float16))
            starts.append(total + np.arange(n) * STEP)
            ends.append(np.full(n, total + len(slots)))
            owner.append(np.full(n, i))
            total += len(x)
    if inputs and 0 < labels.sum() < len(labels):
        x, starts, ends, owner = (np.concatenate(a) for a in (inputs, starts, ends, owner))
        # Places behind a text's last word show its row of zeros.
        windows = lambda chosen: x[np.minimum(starts[chosen, None] + np.arange(WINDOW), ends[chosen, None])].astype(np.float32)
        weigh = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share)).astype(np.float32) ** 0.5
        begins = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
        for turn in range(rounds):
            judge = network.logits if turn else lambda given: given[:, :, 1:].max(axis=(1, 2))
            worth = np.concatenate([judge(windows(np.arange(a, min(a + 2048, len(starts))))) for a in range(0, len(starts), 2048)])
            worst = np.lexsort((-worth, owner))[begins]
            network.train(windows(worst), labels.astype(np.float32), weigh, steps, memory)
    return pickle.dumps((network.weights, [t.astype(np.float16) for t in tables]))


def score(texts: pa.Array | pa.ChunkedArray, network: Network, tables: list[np.ndarray]) -> np.ndarray:
    """The probability of the worst window of each text."""
    out = [np.zeros(0)]
    for slots, before, runs in _keys(texts):
        x = _inputs(slots, runs, tables)
        places, firsts = _windows(before)
        worth = np.concatenate([network.logits(x[places[a : a + 2048]]) for a in range(0, len(places), 2048)])
        out.append(_sigmoid(np.maximum.reduceat(worth, firsts).astype(np.float64)))
    return np.concatenate(out)


def score_toxicity(documents: DataFrame, labels: DataFrame, held_out: Callable[[Column], Column], sample: int = 6_000) -> DataFrame:
    """All columns of `documents` with `held_out` and a toxicity `score` (0 to 1),
    which replace columns of these names.

    The model learns from labelled documents that aren't held out: all of them,
    or about `sample` chosen by a hash of their ids where there are more. Null
    and empty texts are scored as a window without words. Documents without an
    id or with a null label are scored but not learned from. Without both kinds
    of label the scores mean nothing and are all alike.
    """
    known = labels.where("toxic is not null").groupBy(F.col("doc_id").alias("labelled")).agg(F.max("toxic").cast("int").alias("toxic"))
    marked = documents.drop("held_out", "score").withColumn("held_out", F.coalesce(held_out(F.col("doc_id")), F.lit(True)))
    n = known.where(~F.coalesce(held_out(F.col("labelled")), F.lit(True))).count()
    chosen = known.where(F.pmod(F.xxhash64("labelled"), F.lit(1_000_000)) < int(min(1.0, sample / max(n, 1)) * 1_000_000))
    taught = marked.where("not held_out").select("doc_id", "text").join(chosen, F.col("doc_id") == F.col("labelled")).select("doc_id", "text", "toxic")

    def teach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if held:
            table = pa.Table.from_batches(held).sort_by("doc_id")
            yield pa.RecordBatch.from_arrays([pa.array([fit(table["text"], table["toxic"].to_numpy())], pa.binary())], ["model"])

    models = stored(taught.coalesce(1).mapInArrow(teach, "model binary"), "model").collect()
    model = documents.sparkSession.sparkContext.broadcast(bytes(models[0][0]) if models else fit(pa.array([], pa.string()), np.zeros(0)))
    schema = marked.withColumn("score", F.lit(0.0)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, tables = pickle.loads(model.value)
        network = Network(2 + len(RUNS))
        network.weights, tables = weights, [t.astype(np.float32) for t in tables]
        for batch in portions(batches):
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score(batch["text"], network, tables))], [*batch.schema.names, "score"])

    return marked.mapInArrow(run, schema)
