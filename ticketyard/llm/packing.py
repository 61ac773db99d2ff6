"""Pack tokenised documents into as few fixed-length sequences as possible.

The number of pieces of each length is all that the plan depends on. A linear
program over configurations (multisets of lengths that fit one sequence) covers
this histogram: multiplicative weights raise the price of lengths that are
covered too little, and a knapsack table finds the configurations of highest
price. The fractional answer is rounded down, and the few pieces left per
configuration are placed by best fit. Spark then numbers the pieces of each
length and looks up their places.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketyard.llm.bpe import byte_bpe
from ticketyard.sources.intermediate import stored


def token_pieces(documents: DataFrame, tokenizer: str, size: int, end_id: int) -> DataFrame:
    """(doc_id, piece, start, length, ids): each document's tokens and `end_id`,
    cut from the end into pieces of `size` tokens; the first may be shorter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(tokenizer)
        end = end_id.to_bytes(4, "little")
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                rows, pieces, starts, ids = [], [], [], []
                for row, text in enumerate(part["text"]):
                    found = bpe.encode(text.as_py() or "") + end
                    n = len(found) // 4
                    cuts = [0, *range(n % size or size, n, size), n]
                    for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        rows.append(row)
                        pieces.append(piece)
                        starts.append(a)
                        ids.append(found[4 * a : 4 * b])
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()),
                     pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array([zlib.crc32(i) for i in ids], pa.int64()), pa.array(ids, pa.binary())],
                    ["doc_id", "piece", "start", "length", "ids_crc32", "ids"],
                )

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary")


def _best_values(prices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The highest total price of lengths that fit each capacity, and the last
    length of such a choice (0: leave one token free)."""
    size = len(prices) - 1
    values, last = np.zeros(size + 1), np.zeros(size + 1, dtype=np.int64)
    for room in range(1, size + 1):
        options = prices[: room + 1] + values[room::-1]
        options[0] = values[room - 1]
        last[room] = options.argmax()
        values[room] = options[last[room]]
    return values, last


def configurations(counts: np.ndarray) -> dict[tuple[int, ...], float]:
    """A fractional cover of the whole histogram (counts[length]) by configurations.

    Each step covers the rest of a length or an eighth of its pieces at least,
    so the number of steps depends on the number of lengths alone.
    """
    size = len(counts) - 1
    lengths = np.flatnonzero(counts)
    cover, weights = np.zeros(size + 1), np.zeros(size + 1)
    found: dict[tuple[int, ...], float] = {}
    while ((short := counts[lengths] - cover[lengths]) > 0).any():
        done = cover[lengths] / counts[lengths]
        weights[lengths] = np.exp(-8 * (done - done.min())) * lengths
        prices = np.full(size + 1, -np.inf)
        prices[lengths] = np.where(short > 0, weights[lengths], 0)
        _, last = _best_values(prices)
        for seed in lengths[short > 0][::-1]:
            left = counts[seed] - cover[seed]
            if left <= 0:
                continue
            chosen, room = [int(seed)], int(size - seed)
            while room > 0:
                if last[room]:
                    chosen.append(int(last[room]))
                    room -= int(last[room])
                else:
                    room -= 1
            kinds, uses = np.unique(chosen, return_counts=True)
            amount = float(np.min((counts[kinds] - cover[kinds]) / uses))
            if amount <= 0:
                continue
            amount = min(amount, max(float(np.min(counts[kinds] / uses)) / 8, 1.0))
            cover[kinds] += amount * uses
            # What floating-point sums leave of a length is no piece.
            cover[kinds] = np.where(counts[kinds] - cover[kinds] < 1e-9 * counts[kinds], counts[kinds], cover[kinds])
            key = tuple(sorted(chosen, reverse=True))
            found[key] = found.get(key, 0.0) + amount
    return found


def plan(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Configurations and how many sequences use each; they hold every piece.

    The program's amounts are rounded down, the fullest configurations first, and
    the pieces that rounding leaves, one sequence a configuration at most, are
    placed by best fit.
    """
    left, out, size = counts.astype(np.int64).copy(), [], len(counts) - 1
    for chosen, amount in sorted(configurations(counts).items(), key=lambda x: (size - sum(x[0]), -x[1])):
        kinds, uses = np.unique(chosen, return_counts=True)
        whole = int(min(np.floor(amount + 1e-9), np.min(left[kinds] // uses)))
        if whole > 0:
            left[kinds] -= whole * uses
            out.append((chosen, whole))
    return out + best_fit(left)


def best_fit(left: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Place the remaining pieces, longest first, into the fullest sequence."""
    size = len(left) - 1
    open_by_room: list[list[list[int]]] = [[] for _ in range(size + 1)]
    for length in range(size, 0, -1):
        room = length
        for _ in range(int(left[length])):
            while room <= size and not open_by_room[room]:
                room += 1
            held = open_by_room[room].pop() if room <= size else []
            held.append(length)
            free = (room if room <= size else size) - length
            open_by_room[free].append(held)
            room = min(room, free) if free >= length else room
    return [(tuple(held), 1) for group in open_by_room for held in group]


def places(chosen: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int, int]]:
    """For each configuration and length, which numbers of that length it takes:
    (length, first number, after last, uses a sequence, first sequence, offset)."""
    out, given, sequence = [], {}, 0
    for held, times in chosen:
        offset = 0
        for length in dict.fromkeys(held):
            uses = held.count(length)
            first = given.get(length, 0)
            given[length] = first + uses * times
            out.append((length, first, given[length], uses, sequence, offset))
            offset += uses * length
        sequence += times
    return out


def pack(pieces: DataFrame, size: int) -> DataFrame:
    """Add (sequence_id, offset) to pieces with a `length` from 1 to `size`.

    Sequences hold at most `size` tokens without gaps. Equal pieces and null
    ids are placed like any others; an empty table stays empty. The driver only
    sees the histogram and the plan made of it, bounded by `size`.
    """
    spark = pieces.sparkSession
    numbered = stored(pieces.withColumn("part", F.spark_partition_id()).withColumn("at", F.monotonically_increasing_id()), "pieces")
    loads = numbered.groupBy("length", "part").agg(F.count("*").alias("n"))
    counts = np.zeros(size + 1)
    for length, n in loads.groupBy("length").agg(F.sum("n")).collect():
        counts[length] = n
    table = places(plan(counts))
    found = spark.createDataFrame(
        pa.table({k: pa.array([r[i] for r in table], pa.int64()) for i, k in enumerate(("length", "low", "high", "uses", "first_sequence", "first_offset"))})
    )
    ranges = found.groupBy("length").agg(F.array_sort(F.collect_list(F.struct("high", "low", "uses", "first_sequence", "first_offset"))).alias("ranges"))

    by_length = "partition by length order by part rows between unbounded preceding and 1 preceding"
    before = loads.select("length", "part", F.expr(f"coalesce(sum(n) over ({by_length}), 0)").alias("before"))
    # One partition of the stored pieces is numbered by itself, so that a length which most pieces share isn't sorted in one task.
    own = F.expr("row_number() over (partition by length, part order by at) - 1")
    ranked = numbered.withColumn("own", own).join(before, ["length", "part"]).withColumn("rank", F.col("own") + F.col("before"))
    held = ranked.join(F.broadcast(ranges), "length").withColumn("range", F.expr("filter(ranges, r -> r.high > rank and r.low <= rank)[0]"))
    nth = F.col("rank") - F.col("range.low")
    return held.select(
        *pieces.columns,
        (F.col("range.first_sequence") + F.floor(nth / F.col("range.uses"))).cast("long").alias("sequence_id"),
        (F.col("range.first_offset") + (nth % F.col("range.uses")) * F.col("length")).cast("long").alias("offset"),
    )


def pack_documents(documents: DataFrame, tokenizer: str, size: int = 1024, end_id: int = 2) -> DataFrame:
    """Tokenise whole documents and place their pieces into sequences of at most
    `size` tokens: (doc_id, piece, start, length, ids_crc32, sequence_id, offset).

    A null text counts as empty and consists of `end_id` alone. Join the
    pieces' ids from `token_pieces` to write the sequences themselves.
    """
    return pack(token_pieces(documents, tokenizer, size, end_id).drop("ids"), size)
