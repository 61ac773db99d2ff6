"""Near-duplicate vectors by collision counting on one-dimensional projections.

Tables of a few coarse projections deal vectors into buckets. In a bucket, many
finer projections are sorted, and each vector's window on every one of them is
searched: two vectors that share enough windows are compared exactly. A pair
counts in the first table that brings it together, so every link counts once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketyard.operators.components import connected_components
from ticketyard.llm.near_duplicates import forest
from ticketyard.sources.intermediate import stored

TABLES, KEYS, LINES = 20, 5, 48
BLOCK = 2048
UNIT = 50_000


@lru_cache(maxsize=4)
def _directions(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    random = np.random.default_rng(9)
    return random.normal(size=(size, TABLES * KEYS)), random.random(TABLES * KEYS), random.normal(size=(size, LINES))


def _unit(vectors: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    x = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _cells(x: np.ndarray, reach: float) -> np.ndarray:
    """The cell of each vector in every table: (vectors, TABLES, KEYS)."""
    coarse, shift, _ = _directions(x.shape[1])
    return np.floor(x @ coarse / (3.8 * reach) + shift).astype(np.int64).reshape(len(x), TABLES, KEYS)


def _deal(reach: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["size"].to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                cells = _cells(_unit(part["embedding"], int(size)), reach)
                keys = (cells * np.array([1, 1009, 1018081, 1027243729, 1036488922561])).sum(axis=2)
                rows = pa.array(np.repeat(np.arange(len(part)), TABLES))
                yield pa.RecordBatch.from_arrays(
                    [part["node"].take(rows), pa.array(np.tile(np.arange(TABLES), len(part))), part["size"].take(rows), pa.array(keys.reshape(-1))],
                    ["node", "number", "size", "key"],
                )

    return run


def collisions(x: np.ndarray, y: np.ndarray, reach: float) -> np.ndarray:
    """For each pair, on how many lines y lies in the window around x."""
    _, _, lines = _directions(x.shape[1])
    if len(x) * len(y) <= 4096:
        return (np.abs((x @ lines)[:, None] - (y @ lines)[None]) <= reach).sum(axis=2, dtype=np.uint8)
    counts = np.zeros((len(x), len(y)), dtype=np.uint8)
    # Places below a window wrap around to numbers above its width.
    small = np.min_scalar_type(len(y))
    place = np.empty(len(y), dtype=small)
    for a, b in zip((x @ lines).T, (y @ lines).T):
        order = np.argsort(b)
        place[order] = np.arange(len(y))
        low, high = np.searchsorted(b[order], a - reach), np.searchsorted(b[order], a + reach, side="right")
        counts += place - low.astype(small)[:, None] < (high - low).astype(small)[:, None]
    return counts


def _compare(cosine: float, reach: float):
    # A pair at the limit shares 68.3 % of its windows on average; five standard errors fewer are allowed.
    least = int(LINES * 0.683 - 5 * (LINES * 0.683 * 0.317) ** 0.5)

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        number, size, key, low, high, block, node, weight = (
            table[c].to_numpy() for c in ("number", "size", "key", "low", "high", "block", "node", "weight"))
        order = np.lexsort((block, key, size, number))
        bucket = np.stack((number[order], size[order], key[order]))
        bounds = np.flatnonzero(np.concatenate(([True], (bucket[:, 1:] != bucket[:, :-1]).any(axis=0), [True])))
        links, a, b = np.zeros(len(node), dtype=np.int64), [], []
        for first, last in zip(bounds[:-1], bounds[1:]):
            rows = order[first:last]
            left, right = rows[block[rows] == low[rows[0]]], rows[block[rows] == high[rows[0]]]
            if not len(left) or not len(right) or len(rows) < 2:
                continue
            alone = low[rows[0]] == high[rows[0]]  # a block against itself
            x = _unit(table["embedding"].take(pa.array(left)), int(size[rows[0]]))
            y = x if alone else _unit(table["embedding"].take(pa.array(right)), int(size[rows[0]]))
            i, j = np.nonzero(collisions(x, y, reach) >= least)
            keep = i < j if alone else np.ones(len(i), dtype=bool)
            i, j = i[keep], j[keep]
            found = np.concatenate([np.einsum("ij,ij->i", x[i[p : p + 65536]], y[j[p : p + 65536]]) for p in range(0, len(i), 65536)] or [np.zeros(0)]) >= cosine
            i, j = i[found], j[found]
            if at := int(number[rows[0]]):
                u = _cells(x, reach)
                v = u if alone else _cells(y, reach)
                met = np.zeros(len(i), dtype=bool)
                for earlier in range(at):
                    met |= (u[i, earlier] == v[j, earlier]).all(axis=1)
                i, j = i[~met], j[~met]
            np.add.at(links, left[i], weight[right[j]])
            np.add.at(links, right[j], weight[left[i]])
            members = np.unique(np.concatenate((left[i], right[j])))
            root = forest(len(members), np.searchsorted(members, left[i]), np.searchsorted(members, right[j]))
            below = root != np.arange(len(members))
            a.append(node[members[below]])
            b.append(node[members[root[below]]])
        some, none = np.flatnonzero(links), np.zeros(0, dtype=np.int64)
        a, b = np.concatenate([node[some], *a]), np.concatenate([node[some], *b])
        counts = np.concatenate((links[some], np.zeros(len(a) - len(some), dtype=np.int64)))
        return pa.table({"a": a, "b": b if len(b) else none, "n": counts})

    return run


def near_vectors(embeddings: DataFrame, cosine: float = 0.95) -> DataFrame:
    """One row per vector: (vec_id, n_links, component_id, kept).

    Vectors of the same size are linked if their cosine in double precision is
    at least `cosine`; component_id is the smallest vec_id reachable. Null,
    empty and zero vectors and those with null or non-finite components link
    with nothing. Equal vectors are searched once and count each. Of the pairs
    right at the limit about one in a thousand is overlooked, of nearer pairs
    fewer. Buckets above BLOCK vectors are compared block against block.
    """
    reach = (2 - 2 * cosine) ** 0.5
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = F.coalesce(finite & F.exists("embedding", lambda v: v != 0), F.lit(False))
    keyed = rows.withColumn("node", F.when(usable, F.xxhash64("embedding")))
    vectors = stored(
        keyed.where("node is not null").groupBy("node", "embedding").agg(F.count("*").alias("weight"), F.min("vec_id").alias("least"))
        .withColumn("size", F.size("embedding").cast("long")), "vectors",
    )
    dealt = stored(vectors.select("node", "size", "embedding").mapInArrow(_deal(reach), "node long, number long, size long, key long"), "buckets")
    bucket = ["number", "size", "key"]
    loads = dealt.groupBy(*bucket).agg(F.count("*").alias("n")).where("n > 1")
    units = loads.agg(F.sum("n")).first()[0] or 0
    members = (
        dealt.join(loads, bucket).withColumn("blocks", F.ceil(F.col("n") / BLOCK))
        .withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select("node", *bucket, "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                F.pmod(F.xxhash64(*bucket), F.lit(units // UNIT + 12)).alias("unit"))
    )
    found = members.join(vectors.select("node", "embedding", "weight"), "node").groupBy("unit", "low", "high").applyInArrow(_compare(cosine, reach), "a long, b long, n long")
    found = stored(found, "links")
    joined = connected_components(found.where("n = 0"))
    links = found.where("n > 0").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("others"))
    named = vectors.select("node", "weight", "least").join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    named = named.join(named.groupBy("component").agg(F.min("least").alias("component_id")), "component").join(links, "node", "left")
    named = named.select("node", "component_id", (F.col("weight") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"))
    out = keyed.select("vec_id", "node").join(named, "node", "left")
    component = F.when(F.col("node").isNotNull(), F.col("component_id")).otherwise(F.col("vec_id"))
    out = out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"))
    return out.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
