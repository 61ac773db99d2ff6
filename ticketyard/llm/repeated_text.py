"""Remove passages that already occur earlier, by maximal repeats of a suffix array.

Every window of `length` bytes names one anchor in it: the short run of bytes
with the least hash. Equal windows name equal anchors, so only anchors that
occur twice can lie in a repeat. Tasks exchange anchor hashes, then the text
around repeated anchors. There an enhanced suffix array groups the suffixes
that share `length` bytes or more; a stack scan over their common prefixes
outputs each maximal repeat (one that can't be extended to the left in all
places) with all its occurrences, and all but the earliest are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketyard.llm.wordhash import EXACT, mix, powers, slices, utf8

GRAM = 20
CHUNK_BYTES = 4 << 20
SUFFIX_BYTES = 1 << 18
GAP = 0xFF  # never part of UTF-8


def anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The anchors of all windows inside the texts: their hashes, and the first
    and last window start that names each."""
    n = len(data)
    if n < length:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    power, inverse = powers(1 << n.bit_length())
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(EXACT[data] * power[:n], out=sums[1:])
    grams = mix((sums[GRAM:] - sums[:-GRAM]) * inverse[: n - GRAM + 1])
    least = (grams >> np.uint64(32) << np.uint64(32)) | np.arange(len(grams), dtype=np.uint64)
    width, reach = length - GRAM + 1, 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < width:
        least = np.minimum(least[: reach - width], least[width - reach :])
    inside = np.zeros(len(least) + 1, dtype=np.int8)
    begins, ends = offsets[:-1], np.diff(offsets) - length + 1
    begins, ends = begins[ends > 0], ends[ends > 0]
    np.add.at(inside, begins, 1)
    np.add.at(inside, begins + ends, -1)
    starts = np.flatnonzero(np.cumsum(inside[:-1], dtype=np.int8))
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), starts, starts
    at = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    fresh = np.flatnonzero(np.concatenate(([True], (at[1:] != at[:-1]) | (starts[1:] != starts[:-1] + 1))))
    return grams[at[fresh]], starts[fresh], starts[np.concatenate((fresh[1:], [len(starts)])) - 1]


def _ranks(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    ordered = values[order]
    steps = ordered[1:] != ordered[:-1]
    del ordered
    ranks = np.zeros(len(values), dtype=np.uint32)
    ranks[order[1:]] = np.cumsum(steps, dtype=np.uint32)
    return ranks


def _joined(high: np.ndarray, low: np.ndarray, by: int, bits: int) -> np.ndarray:
    """Each value of `high` followed by the `bits` of that `by` places on in `low`."""
    out = high.astype(np.uint64)
    out <<= np.uint64(bits)
    out[: max(len(low) - by, 0)] |= low[by:]
    return out


def maximal_repeats(data: np.ndarray, length: int) -> Iterator[tuple[int, list[int]]]:
    """(common length, occurrences) of each maximal repeat of at least `length`
    bytes in texts that are joined and ended by GAP."""
    words, depth = data, min(8, length)
    for k in range(1, depth):
        words = _joined(words, data, k, 8)
    ranks = _ranks(words)
    del words
    while depth < length:
        step = min(depth, length - depth)
        ranks = _ranks(_joined(ranks, ranks, step, 32))
        depth += step
    ends = np.flatnonzero(data == GAP)
    rest = np.repeat(ends.astype(np.uint32), np.diff(ends, prepend=-1))
    rest -= np.arange(len(data), dtype=np.uint32)
    suffixes = np.flatnonzero(rest >= length)
    suffixes = suffixes[np.argsort(ranks[suffixes], kind="stable")]
    if not len(suffixes):
        return
    before = np.where(suffixes > 0, data[suffixes - 1], GAP)
    group = ranks[suffixes]
    bounds = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1], [True])))
    sizes = np.diff(bounds)
    low, high = np.minimum.reduceat(before, bounds[:-1]), np.maximum.reduceat(before, bounds[:-1])
    for g in np.flatnonzero((sizes > 1) & ((low != high) | (high == GAP))):
        members = suffixes[bounds[g] : bounds[g + 1]].tolist()
        yield from _intervals([(data[p : p + rest[p]].tobytes(), int(data[p - 1]) if p else GAP, p) for p in members], length)


def _intervals(members: list[tuple[bytes, int, int]], length: int) -> Iterator[tuple[int, list[int]]]:
    """Stack scan over sorted suffixes: an interval closes where the common
    prefix of neighbours becomes shorter. `left` is None once the bytes before
    its occurrences differ; GAP differs from everything."""
    members.sort()

    def merged(a: int | None, b: int | None) -> int | None:
        return a if a == b and a != GAP else None

    stack: list[list] = []  # [common prefix, first member, left]
    for i in range(1, len(members) + 1):
        common = _common(members[i - 1][0], members[i][0]) if i < len(members) else 0
        first, left = i - 1, members[i - 1][1]
        while stack and stack[-1][0] > common:
            depth, first, kept = stack.pop()
            left = merged(kept, left)
            if left is None and depth >= length:
                yield depth, [p for _, _, p in members[first:i]]
        if stack and stack[-1][0] == common:
            stack[-1][2] = merged(stack[-1][2], left)
        elif common >= length:
            stack.append([common, first, left])


def _common(a: bytes, b: bytes) -> int:
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while low + 1 < high:
        middle = (low + high) // 2
        low, high = (middle, high) if a[:middle] == b[:middle] else (low, middle)
    return low


def _texts(table: pa.Table, notes: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """A chunk's different documents in a fixed order, and which are copies."""
    table = table.select(["doc_id", "text_key", "text"]).combine_chunks()
    ids, keys = table["doc_id"].to_numpy(), table["text_key"].to_numpy()
    order = np.lexsort((keys, ids))
    fresh = np.concatenate(([True], (ids[order][1:] != ids[order][:-1]) | (keys[order][1:] != keys[order][:-1])))[: len(order)]
    table = table.take(pa.array(order[fresh]))
    copies = set(zip(notes["id"].to_pylist(), notes["key"].to_pylist()))
    return table, np.array([x in copies for x in zip(table["doc_id"].to_pylist(), table["text_key"].to_pylist())], dtype=bool)


def _found(table: pa.Table, copies: np.ndarray, length: int):
    data, offsets = utf8(table["text"])
    for first, last in slices(offsets):
        at = offsets[first : last + 1]
        own = data[at[0] : at[-1]]
        hashes, low, high = anchors(own, at - at[0], length)
        doc = np.searchsorted(at - at[0], low, side="right") - 1
        keep = ~copies[first + doc]
        yield own, hashes[keep], low[keep], high[keep], first + doc[keep], (at - at[0])[doc[keep]]


def _ask(length: int, shards: int):
    def run(key: tuple, table: pa.Table, notes: pa.Table) -> pa.Table:
        texts, copies = _texts(table, notes.filter(pc.is_null(notes["data"])))
        found = [x[1] for x in _found(texts, copies, length)]
        hashes = np.unique(np.concatenate([np.zeros(0, dtype=np.uint64), *found]))
        shard = hashes % np.uint64(shards)
        order = np.argsort(shard, kind="stable")
        bounds = np.searchsorted(shard[order], np.arange(shards + 1))
        rows = [(s, hashes[order[a:b]].tobytes()) for s, (a, b) in enumerate(zip(bounds, bounds[1:])) if b > a]
        return pa.table({"shard": pa.array([s for s, _ in rows], pa.int64()), "chunk": pa.array([key[0].as_py()] * len(rows), pa.int64()), "data": pa.array([d for _, d in rows], pa.binary())})

    return run


def _answer(table: pa.Table) -> pa.Table:
    """Tell each chunk which of its anchors occur in another chunk too."""
    parts = [np.frombuffer(d, dtype=np.uint64) for d in table["data"].to_pylist()]
    values, counts = np.unique(np.concatenate(parts), return_counts=True)
    values = values[counts > 1]
    shared = [p[np.isin(p, values, assume_unique=True)] for p in parts]
    return pa.table({"to": table["chunk"], "id": pa.nulls(len(table), pa.int64()), "key": pa.nulls(len(table), pa.int64()), "data": pa.array([s.tobytes() for s in shared], pa.binary())})


def _contexts(length: int, shards: int):
    def run(key: tuple, table: pa.Table, notes: pa.Table) -> pa.Table:
        is_copy = pc.is_null(notes["data"])
        texts, copies = _texts(table, notes.filter(is_copy))
        shared = np.concatenate([np.zeros(0, dtype=np.uint64), *[np.frombuffer(d, dtype=np.uint64) for d in notes.filter(pc.invert(is_copy))["data"].to_pylist()]])
        found = list(_found(texts, copies, length))
        values, counts = np.unique(np.concatenate([np.zeros(0, dtype=np.uint64), *[x[1] for x in found]]), return_counts=True)
        shared = np.union1d(shared, values[counts > 1])
        hashes, docs, starts, parts, seen, repeated = [], [], [], [], set(), []
        for own, anchor, low, high, doc, begin in found:
            keep = np.flatnonzero(np.isin(anchor, shared))
            raw = own.tobytes()
            first = np.ones(len(keep), dtype=bool)
            for i, (a, b) in enumerate(zip(low[keep].tolist(), high[keep].tolist())):
                part = raw[a : b + length]
                if part in seen:
                    first[i] = False
                else:
                    seen.add(part)
                    parts.append(part)
            # Texts come in document order, so these contexts repeat an earlier one whatever other chunks hold.
            later, keep = keep[~first], keep[first]
            repeated.append(np.stack((doc[later], (low - begin)[later], (high - begin)[later] + length), axis=1))
            hashes.append(anchor[keep])
            docs.append(doc[keep])
            starts.append((low - begin)[keep])
        none = np.zeros(0, dtype=np.int64)
        hashes, docs, starts = np.concatenate([none.astype(np.uint64), *hashes]), np.concatenate([none, *docs]), np.concatenate([none, *starts])
        at = pa.array(docs)
        chunk = key[0].as_py()
        rows = pa.table({
            "shard": pa.array((hashes % np.uint64(shards)).astype(np.int64)), "anchor": pa.array(hashes.view(np.int64)), "chunk": pa.array(np.full(len(docs), chunk)),
            "doc": at, "doc_id": texts["doc_id"].take(at), "text_key": texts["text_key"].take(at), "start": pa.array(starts), "part": pa.array(parts, pa.binary()),
        })
        spans = np.concatenate([np.zeros((0, 3), dtype=np.int64), *repeated])
        # One row without a document carries the chunk's own repeats.
        passed = {"shard": chunk % shards, "anchor": 0, "chunk": chunk, "doc": -1, "doc_id": 0, "text_key": 0, "start": 0, "part": spans.astype(np.int64).tobytes()}
        return pa.concat_tables([rows, pa.Table.from_pylist([passed] if len(spans) else [], rows.schema)])

    return run


def _repeats(length: int):
    def run(table: pa.Table) -> pa.Table:
        has_document = pc.greater_equal(table["doc"], 0)
        passed, table = table.filter(pc.invert(has_document)), table.filter(has_document)
        anchor, chunk, doc, start = (table[c].to_numpy() for c in ("anchor", "chunk", "doc", "start"))
        order = np.lexsort((start, table["text_key"].to_numpy(), table["doc_id"].to_numpy()))
        place = np.empty(len(order), dtype=np.int64)
        place[order] = np.arange(len(order))
        parts = table["part"].to_pylist()
        first: dict[bytes, int] = {}
        later, spans = [], []
        for row in order.tolist():
            if first.setdefault(parts[row], row) != row:
                later.append(row)
        if later:
            rows = np.array(later)
            spans.append(np.stack((rows, start[rows], start[rows] + np.array([len(parts[r]) for r in later])), axis=1))
        rest = np.array(list(first.values()), dtype=np.int64)
        rest = rest[np.argsort(anchor[rest], kind="stable")]
        bounds = np.flatnonzero(np.concatenate(([True], anchor[rest][1:] != anchor[rest][:-1], [True])))
        groups = [rest[a:b] for a, b in zip(bounds, bounds[1:]) if len(rest)]
        batch, size = [], 0
        removed = []
        for group in groups:
            inner = len(group) > 1 or len(parts[group[0]]) >= length + 1
            if inner:
                batch += group.tolist()
                size += sum(len(parts[r]) for r in group)
            if size >= SUFFIX_BYTES:
                removed += _scan(batch, parts, start, place, length)
                batch, size = [], 0
        removed += _scan(batch, parts, start, place, length)
        if removed:
            spans.append(np.array(removed))
        spans = np.concatenate([np.zeros((0, 3), dtype=np.int64), *spans])
        owner = chunk[spans[:, 0]]
        by = np.argsort(owner, kind="stable")
        packed = np.stack((doc[spans[:, 0]], spans[:, 1], spans[:, 2]), axis=1)[by]
        chunks, bounds = np.unique(owner[by], return_index=True)
        bounds = [*bounds.tolist(), len(by)]
        to = chunks.tolist() + passed["chunk"].to_pylist()
        data = [packed[a:b].tobytes() for a, b in zip(bounds, bounds[1:])] + passed["part"].to_pylist()
        return pa.table({"to": pa.array(to, pa.int64()), "id": pa.nulls(len(to), pa.int64()), "key": pa.nulls(len(to), pa.int64()), "data": pa.array(data, pa.binary())})

    return run


def _scan(rows: list[int], parts: list[bytes], start: np.ndarray, place: np.ndarray, length: int) -> list[tuple[int, int, int]]:
    if not rows:
        return []
    gap = bytes([GAP])
    begins = np.cumsum([0] + [len(parts[r]) + 1 for r in rows])
    removed = []
    for common, found in maximal_repeats(np.frombuffer(gap.join(parts[r] for r in rows) + gap, dtype=np.uint8), length):
        held = np.searchsorted(begins, found, side="right") - 1
        owners = [rows[h] for h in held]
        at = [int(start[r] + p - begins[h]) for r, h, p in zip(owners, held, found)]
        # Rows are in document order; within one document the start decides.
        first = min(range(len(found)), key=lambda i: (place[owners[i]], at[i]))
        removed += [(r, a, a + common) for i, (r, a) in enumerate(zip(owners, at)) if i != first]
    return removed


def _whole(raw: bytes, a: int, b: int) -> tuple[int, int]:
    """The span with all of the characters that it cuts."""
    while 0 < a < len(raw) and raw[a] & 0xC0 == 0x80:
        a -= 1
    while b < len(raw) and raw[b] & 0xC0 == 0x80:
        b += 1
    return a, b


def _cut(whole_characters: bool):
    def run(table: pa.Table, notes: pa.Table) -> pa.Table:
        is_copy = pc.is_null(notes["data"])
        texts, copies = _texts(table, notes.filter(is_copy))
        spans = np.concatenate([np.zeros((0, 3), dtype=np.int64), *[np.frombuffer(d, dtype=np.int64).reshape(-1, 3) for d in notes.filter(pc.invert(is_copy))["data"].to_pylist()]])
        spans = spans[np.lexsort((spans[:, 1], spans[:, 0]))]
        bounds = np.searchsorted(spans[:, 0], np.arange(len(texts) + 1))
        results = {}
        for i, (doc_id, text_key, text) in enumerate(zip(*(texts[c].to_pylist() for c in ("doc_id", "text_key", "text")))):
            raw, kept, runs, end, begin = (text or "").encode(), [], 0, 0, None
            own = [(0, len(raw))] if copies[i] else spans[bounds[i] : bounds[i + 1], 1:].tolist()
            for a, b in own:
                a, b = _whole(raw, a, b) if whole_characters else (a, b)
                if begin is None or a > end:
                    kept.append(raw[end:a])
                    runs, begin = runs + 1, a
                end = max(end, b)
            kept.append(raw[end:])
            results[doc_id, text_key] = (len(raw), runs, b"".join(kept))
        found = [results[x] for x in zip(table["doc_id"].to_pylist(), table["text_key"].to_pylist())]
        return pa.table({
            "doc_id": table["doc_id"], "text_key": table["text_key"], "n_bytes": pa.array([f[0] for f in found], pa.int64()),
            "n_spans": pa.array([f[1] for f in found], pa.int64()), "kept": pa.array([f[2] for f in found], pa.binary()),
        })

    return run


def remove_repeats(documents: DataFrame, length: int = 100, whole_characters: bool = False) -> DataFrame:
    """Each document without the bytes that a repeated string covers:
    (doc_id, text_key, n_bytes, n_spans, kept), `kept` being the remaining UTF-8
    bytes and text_key xxhash64(text), 0 for a null.

    A byte goes if a string of `length` bytes over it also starts earlier: in a
    document of smaller doc_id, or further left in the same one. Matches never
    cross documents and are judged on the input. Null texts count as empty, a
    null doc_id comes last, different texts of one doc_id follow in a fixed
    order, and repeated rows are one document whose result is repeated. With
    `whole_characters` a character that would be cut in part goes whole.
    """
    last = F.lit((1 << 63) - 1)
    texts = documents.select(F.coalesce(F.col("doc_id").cast("long"), last).alias("doc_id"), "text").withColumn("text_key", F.coalesce(F.xxhash64("text"), F.lit(0)))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks, shards = total // CHUNK_BYTES + 1, total // (8 * CHUNK_BYTES) + 6
    texts = texts.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text_key"), F.lit(chunks)))

    keys = texts.where(F.octet_length("text") >= length).select("doc_id", "text_key", F.crc32("text").alias("check"), "chunk")
    firsts = keys.groupBy("text_key", "check").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = keys.join(firsts, ["text_key", "check"]).where("doc_id > first").select(
        F.col("chunk").alias("to"), F.col("doc_id").alias("id"), F.col("text_key").alias("key"), F.lit(None).cast("binary").alias("data"))

    held = texts.groupBy("chunk")
    notes = "to long, id long, key long, data binary"
    asked = held.cogroup(copies.groupBy("to")).applyInArrow(_ask(length, shards), "shard long, chunk long, data binary")
    shared = asked.groupBy("shard").applyInArrow(_answer, notes)
    contexts = held.cogroup(copies.unionAll(shared).groupBy("to")).applyInArrow(
        _contexts(length, 4 * shards), "shard long, anchor long, chunk long, doc long, doc_id long, text_key long, start long, part binary"
    )
    spans = contexts.groupBy("shard").applyInArrow(_repeats(length), notes)
    cut = held.cogroup(copies.unionAll(spans).groupBy("to")).applyInArrow(_cut(whole_characters), "doc_id long, text_key long, n_bytes long, n_spans long, kept binary")
    return cut.select(F.when(F.col("doc_id") < last, F.col("doc_id")).alias("doc_id"), "text_key", "n_bytes", "n_spans", "kept")
