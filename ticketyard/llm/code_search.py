"""Exact nearest neighbours of 64-bit codes by incremental multi-index hashing.

A code is cut into four segments of 16 bits. Two codes that differ in fewer
than 4 * (r + 1) bits agree in some segment up to r bits. So all codes with a
segment within r bits of the query's are verified for r = 0, 1, 2, ..., and a
query is finished once its k-th distance is below 4 * (r + 1): nothing nearer
can be missing.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketyard.sources.intermediate import stored

SEGMENTS, WIDTH = 4, 16
CODES, QUERIES = 16_384, 4_096


def sign_code(vector: str) -> Column:
    """The signs of a vector's first 64 components as a bigint; null for a null
    vector. Null and NaN components count as not positive."""
    bit = lambda i: F.when(F.get(F.col(vector), F.lit(i)) > 0, F.lit(1 << i if i < 63 else -(1 << 63)).cast("long")).otherwise(F.lit(0).cast("long"))
    code = bit(0)
    for i in range(1, 64):
        code = code.bitwiseOR(bit(i))
    return F.when(F.col(vector).isNotNull(), code)


def _nearest(k: int, radius: int):
    flips = [sum(1 << b for b in bits) for bits in combinations(range(WIDTH), radius)]

    def run(queries: pa.Table, codes: pa.Table) -> pa.Table:
        asked, code, owner = (t[c].to_numpy() for t, c in ((queries, "query"), (codes, "code"), (codes, "id")))
        asked, code = asked.view(np.uint64), code.view(np.uint64)
        if not len(asked) or not len(code):
            return pa.table({"query": pa.array([], pa.int64()), "distance": pa.array([], pa.int32()), "id": pa.array([], pa.int64())})
        tables = []
        for segment in range(SEGMENTS):
            parts = ((code >> np.uint64(WIDTH * segment)) & np.uint64(0xFFFF)).astype(np.int64)
            order = np.argsort(parts, kind="stable")
            tables.append((order, np.searchsorted(parts[order], np.arange((1 << WIDTH) + 1))))
        rows, distances, ids = [], [], []
        for query in asked:
            found = []
            for segment, (order, starts) in enumerate(tables):
                own = int(query >> np.uint64(WIDTH * segment)) & 0xFFFF
                near = own ^ np.array(flips)
                low, high = starts[near], starts[near + 1]
                some = np.flatnonzero(high > low)
                found += [order[low[i] : high[i]] for i in some.tolist()]
            if not found:
                continue
            at = np.unique(np.concatenate(found))
            far = np.bitwise_count(code[at] ^ query).astype(np.int32)
            if len(at) > k:
                close = far <= np.partition(far, k - 1)[k - 1]
                at, far = at[close], far[close]
            best = np.lexsort((owner[at], far))[:k]
            rows.append(np.full(len(best), query))
            distances.append(far[best])
            ids.append(owner[at[best]])
        join = lambda parts, kind: np.concatenate([np.zeros(0, dtype=kind), *parts])
        return pa.table({"query": join(rows, np.uint64).view(np.int64), "distance": join(distances, np.int32), "id": join(ids, np.int64)})

    return run


def nearest_codes(queries: DataFrame, codes: DataFrame, k: int = 10) -> DataFrame:
    """The k codes of smallest Hamming distance for each query, ties by smallest
    id: (query_id, rank, id, distance).

    `queries` and `codes` have (id, code). A row isn't its own neighbour. Rows
    with a null code or id are neither searched nor found; where fewer than k
    others exist, all are returned. Repeated rows of one id count once. Of
    equal codes only the k + 1 smallest ids are searched, as no other can be
    among the nearest k.
    """
    usable = codes.where("id is not null and code is not null").select(F.col("id").cast("long").alias("id"), "code").distinct()
    place = F.row_number().over(Window.partitionBy("code").orderBy("id"))
    index = usable.withColumn("place", place).where(F.col("place") <= k + 1).drop("place")
    index = stored(index.withColumn("part", F.xxhash64("id")), "codes")
    asked = queries.where("id is not null and code is not null").select(F.col("id").cast("long").alias("query_id"), F.col("code").alias("query")).distinct()
    waiting = stored(asked.select("query").distinct(), "queries")
    n, total = waiting.count(), index.count()
    blocks = total // CODES + 1
    index = index.withColumn("block", F.pmod("part", F.lit(blocks)))
    best, answers = None, []
    nearest_first = Window.partitionBy("query").orderBy("distance", "id")
    for radius in range(WIDTH + 1):
        if not n:
            break
        groups = n // QUERIES + 1
        spread = waiting.withColumn("group", F.pmod(F.xxhash64("query"), F.lit(groups))).withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
        dealt = index.withColumn("group", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long")))).select(F.col("group").alias("g"), F.col("block").alias("b"), "code", "id")
        found = spread.groupBy("group", "block").cogroup(dealt.groupBy("g", "b")).applyInArrow(_nearest(k + 1, radius), "query long, distance int, id long")
        found = found if best is None else found.unionAll(best.join(waiting, "query", "left_semi")).distinct()
        best = stored(found.withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= k + 1).drop("rank"), "nearest")
        covered = best.groupBy("query").agg(F.count("*").alias("n"), F.max("distance").alias("far"))
        done = covered.where((F.col("n") > k) & (F.col("far") < SEGMENTS * (radius + 1)) | F.lit(radius == WIDTH)).select("query")
        answers.append(best.join(done, "query", "left_semi"))
        waiting = stored(waiting.join(done, "query", "left_anti"), "queries")
        n = waiting.count()
    if not answers:
        return asked.select("query_id", F.lit(0).alias("rank"), F.col("query").alias("id"), F.lit(0).alias("distance")).limit(0)
    found = answers[0]
    for answer in answers[1:]:
        found = found.unionAll(answer)
    others = asked.join(found, "query").where("query_id <> id")
    ranked = others.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "id", "distance")
