"""Near-duplicate documents by SetSketch registers.

Every text becomes its set of word shingles and a sketch of that set: register
i holds the exponentially spaced level of the smallest value that hash function
i takes on the set. Sketches of parts merge by taking the larger registers, and
two registers agree about as often as their sets overlap. Bands of registers
bring likely partners into one candidate group. Within a group, a joint
likelihood of the registers that are larger, smaller and equal (given both set
sizes) drops documents without a likely partner, and the full sets decide the
rest exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketyard.operators.components import connected_components
from ticketyard.sources.intermediate import stored
from ticketyard.llm.wordhash import mix, portions, slices, utf8, words

REGISTERS = 224
#: The chance that a pair at the threshold shares no band, at most.
OVERLOOKED = 1e-5
LEVEL_BASE = 1.1
#: Shingles of one unit of exact comparison; larger groups are compared block by block.
UNIT_SHINGLES = 1_000_000

_random = np.random.default_rng(7)
_FACTORS = _random.integers(1, 1 << 63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _random.integers(0, 1 << 63, REGISTERS, dtype=np.uint64)


def shingle_sets(texts: pa.ChunkedArray | pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of the word shingles of each text. A text of
    fewer words is one shingle; one without words has none."""
    data, offsets = utf8(texts)
    for first, last in slices(offsets):
        at = offsets[first : last + 1]
        hashes, counts = words(data[at[0] : at[-1]], at - at[0])
        n = max(len(hashes) - size + 1, 0)
        runs = np.full(n, size, dtype=np.uint64)
        for k in range(size):
            runs = mix(runs * np.uint64(0x2545F4914F6CDD1D) + hashes[k : k + n])
        for a, b in zip(counts[:-1], counts[1:]):
            if b - a >= size:
                found = np.sort(runs[a : b - size + 1])
                yield found[np.concatenate(([True], found[1:] != found[:-1]))]
            elif b > a:
                whole = np.full(1, b - a, dtype=np.uint64)
                for h in hashes[a:b]:
                    whole = mix(whole * np.uint64(0x2545F4914F6CDD1D) + h)
                yield whole
            else:
                yield np.zeros(0, dtype=np.uint64)


def sketch(found: np.ndarray) -> np.ndarray:
    """The registers of a set that isn't empty."""
    least = np.full(REGISTERS, np.iinfo(np.uint64).max)
    for at in range(0, len(found), 256):
        np.minimum(least, (found[at : at + 256, None] * _FACTORS + _OFFSETS).min(axis=0), out=least)
    waits = -np.log1p(-(least.astype(np.float64) + 0.5) / 2.0**64 * (1 - 1e-12))
    return np.clip(np.floor(40 - np.log(waits) / np.log(LEVEL_BASE)), 0, 255).astype(np.uint8)


def _sketches(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            sizes, keys, registers = [], [], []
            for found in shingle_sets(batch["text"], size):
                sizes.append(len(found))
                keys.append(int(found.sum(dtype=np.uint64)) if len(found) else 0)
                registers.append(sketch(found).tobytes() if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_key"], pa.array(sizes, pa.int64()),
                 pa.array(np.array(keys, dtype=np.uint64).view(np.int64)), pa.array(registers, pa.binary())],
                ["doc_id", "text_key", "n_shingles", "set_key", "registers"],
            )

    return run


def _chance(x: np.ndarray) -> np.ndarray:
    return -np.log1p(-np.clip(x, 1e-9, 1) * (LEVEL_BASE - 1) / LEVEL_BASE) / np.log(LEVEL_BASE)


def band_width(percent: int) -> int:
    """The most registers a band can have for OVERLOOKED to hold, one at least."""
    other = (1 - percent / 100) / 2
    equal = 1 - 2 * float(_chance(np.array(other)))
    return max((w for w in range(1, REGISTERS + 1) if (1 - equal**w) ** (REGISTERS // w) <= OVERLOOKED), default=1)


def plausible(larger: np.ndarray, smaller: np.ndarray, n: np.ndarray, m: np.ndarray, least: float) -> np.ndarray:
    """Whether a similarity of `least` or more fits the compared registers, as
    against the likeliest similarity: within five standard errors."""
    share, other = n / (n + m), m / (n + m)
    best = np.full(len(n), -np.inf)
    above = best.copy()
    for j in np.concatenate((np.linspace(0, least, 18)[:-1], np.linspace(least, 1, 6))):
        up, down = _chance(share - other * j), _chance(other - share * j)
        fit = larger * np.log(up) + smaller * np.log(down) + (REGISTERS - larger - smaller) * np.log(np.clip(1 - up - down, 1e-9, 1))
        best = np.maximum(best, fit)
        if j >= least:
            above = np.maximum(above, fit)
    return above >= best - 12.5


def _likely(registers: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Which members of a group have a likely partner in it."""
    likely = np.zeros(len(sizes), dtype=bool)
    for i in range(len(sizes) - 1):
        rest = np.arange(i + 1, len(sizes))
        fits = 100 * np.minimum(sizes[i], sizes[rest]) >= percent * np.maximum(sizes[i], sizes[rest])
        rest = rest[fits]
        up = (registers[i] > registers[rest]).sum(axis=1)
        down = (registers[i] < registers[rest]).sum(axis=1)
        close = up + down <= REGISTERS * 0.5
        rest, up, down = rest[close], up[close], down[close]
        if len(rest):
            rest = rest[plausible(up, down, np.full(len(rest), sizes[i], dtype=float), sizes[rest].astype(float), percent / 100)]
            likely[rest] = True
            likely[i] |= len(rest) > 0
    return likely


def _links(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of sets with 100 * intersection >= percent * union."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = uses > 1
    number = np.cumsum(shared) - 1
    keep = shared[column]
    owner, column = owner[keep], number[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    step = max(64, (1 << 23) // len(sets))
    for at in range(0, int(shared.sum()), step):
        a, b = np.searchsorted(column, (at, at + step))
        part = np.zeros((len(sets), min(step, int(shared.sum()) - at)), dtype=np.float32)
        part[owner[a:b], column[a:b] - at] = 1
        common += part @ part.T
    common = np.rint(common).astype(np.int64)
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    return np.nonzero(np.triu(linked, 1))


def forest(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest index that each of n nodes reaches over the given pairs."""
    root = np.arange(n)
    while len(left):
        low = np.minimum(root[left], root[right])
        before = root.copy()
        np.minimum.at(root, root[left], low)
        np.minimum.at(root, root[right], low)
        root = root[root]
        if (root == before).all():
            break
    while (root != root[root]).any():
        root = root[root]
    return root


def _verify(size: int, percent: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        group, node = table["component"].to_numpy(), table["node"].to_numpy()
        order = np.lexsort((node, group))
        fresh = np.concatenate(([True], (group[order][1:] != group[order][:-1]) | (node[order][1:] != node[order][:-1])))
        order = order[fresh]
        table, group, node = table.take(pa.array(order)), group[order], node[order]
        sets = list(shingle_sets(table["text"], size))
        registers = np.frombuffer(b"".join(table["registers"].to_pylist()), dtype=np.uint8).reshape(-1, REGISTERS)
        sizes = np.array([len(s) for s in sets])
        a, b = [], []
        starts = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1], [True])))
        for first, last in zip(starts[:-1], starts[1:]):
            member = first + np.flatnonzero(_likely(registers[first:last], sizes[first:last], percent))
            if len(member) > 1:
                root = forest(len(member), *_links([sets[i] for i in member], percent))
                below = root != np.arange(len(root))
                a.append(node[member[below]])
                b.append(node[member[root[below]]])
        none = np.zeros(0, dtype=np.int64)
        return pa.table({"a": np.concatenate([none, *a]), "b": np.concatenate([none, *b])})

    return run


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: (doc_id, n_shingles, component_id, text_key, kept),
    text_key being xxhash64(text), to tell texts of one doc_id apart.

    Two documents are linked if their sets of `shingle_words`-word shingles
    have a Jaccard similarity of at least `percent` / 100; component_id is the
    smallest doc_id reachable over links. Words are runs of bytes other than
    space and 0x09-0x0D, with A-Z as a-z. Texts with fewer words count as one
    shingle; texts without words (null, empty, blank) link with nothing. Equal
    sets are always linked, so repeated rows stay repeated and share a
    component. A null doc_id is kept only where no other id is reached.

    Documents with equal sets are reduced to one before the search. A different
    pair at the threshold is overlooked with a probability of about OVERLOOKED at
    most; pairs found are decided on the full sets. A candidate group above
    UNIT_SHINGLES is compared block against block in several tasks, and each
    task reports at most one link per document.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn("text_key", F.xxhash64("text"))
    sketches = stored(
        texts.mapInArrow(_sketches(shingle_words), "doc_id long, text_key long, n_shingles long, set_key long, registers binary"),
        "sketches",
    )
    sets = sketches.where("n_shingles > 0").groupBy("set_key", "n_shingles").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key", "registers")).alias("one")
    )
    sets = stored(sets.select("set_key", "n_shingles", "one.*").withColumn("node", F.xxhash64("set_key", "n_shingles")), "sets")

    width = band_width(percent)
    bands = F.array(*[F.xxhash64(F.lit(i), F.substring("registers", i * width + 1, width)) for i in range(REGISTERS // width)])
    banded = sets.select("node", F.explode(bands).alias("band"))
    hubs = banded.groupBy("band").agg(F.min("node").alias("hub"), F.count("*").alias("n")).where("n > 1")
    near = banded.join(hubs, "band").where("node <> hub").select(F.col("node").alias("a"), F.col("hub").alias("b"))
    groups = stored(connected_components(near).join(sets.drop("set_key", "unnamed"), "node"), "candidates")

    loads = groups.groupBy("component").agg(F.ceil(F.sum("n_shingles") / (UNIT_SHINGLES / 2)).alias("blocks"))
    units = int(groups.agg(F.sum("n_shingles")).first()[0] or 0) // UNIT_SHINGLES + 1
    block = F.pmod(F.xxhash64("node"), "blocks")
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    dealt = (
        groups.join(loads, "component").withColumn("block", F.when(F.col("blocks") > 2, block).otherwise(F.lit(0)))
        .withColumn("blocks", F.when(F.col("blocks") > 2, F.col("blocks")).otherwise(F.lit(1).cast("long")))
        .withColumn("other", other)
        .select("node", "component", "registers", "doc_id", "text_key",
                F.pmod(F.xxhash64("component"), F.lit(units)).alias("unit"),
                F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )
    links = (
        dealt.join(texts.withColumnRenamed("doc_id", "id").withColumnRenamed("text_key", "key"), F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")))
        .select("unit", "low", "high", "node", "component", "registers", "text")
        .groupBy("unit", "low", "high").applyInArrow(_verify(shingle_words, percent), "a long, b long")
    )
    joined = connected_components(links)
    named = sets.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = named.join(least, "component").select("set_key", "n_shingles", "component_id")
    out = sketches.select("doc_id", "text_key", "n_shingles", "set_key").join(named, ["set_key", "n_shingles"], "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    out = out.select("doc_id", "n_shingles", component.alias("component_id"), "text_key")
    return out.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
