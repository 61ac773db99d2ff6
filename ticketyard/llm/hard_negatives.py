"""Hard negatives for contrastive training, by threshold joins of vectors.

An anchor's positives are the best rows of its own label; its hard negatives are
rows of other labels that score nearly as high as a positive. Both are found by
joins that return every pair with a score from a threshold on. The vectors are
indexed by dimension, strongest first, without the last ones, which norms show to
add little. Products are summed over the index; pairs that the norms of what is
missing can't lift to the threshold go, and only the rest is summed to the end.
Thresholds start where rows known beforehand suggest, and fall for the anchors
whose lists aren't full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketyard.functions.ids import with_dense_ids
from ticketyard.session import new_run_folder
from ticketyard.sources.intermediate import stored

GROUP = 16_384
ROWS = 2_048
GUIDES = 1_024
#: Dimensions stay out of the index while they can add less than this share of a threshold.
COVERED = 0.25
NONE, ALL = np.iinfo(np.int64).min, np.iinfo(np.int64).max
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def whole_vectors(batch: pa.RecordBatch | pa.Table, scale: int, size: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(ids, labels, vectors) of the rows that take part, with each component
    multiplied by `scale` and rounded down. Vectors are cut or filled with zeros
    to `size` components, if given, or to the longest."""
    column = batch["embedding"].combine_chunks() if isinstance(batch, pa.Table) else batch["embedding"]
    counts = np.asarray(column.value_lengths().fill_null(0), dtype=np.int64)
    values = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    owner = np.repeat(np.arange(len(counts)), counts)
    good = np.bincount(owner[~np.isfinite(values)], minlength=len(counts)) == 0
    for needed in (column, batch["label"], batch["vec_id"]):
        good &= np.asarray(needed.is_valid())
    size = size if size is not None else int(counts[good].max(initial=0))
    place = np.arange(len(values)) - np.repeat(np.cumsum(counts) - counts, counts)
    inside = (place < size) & good[owner]
    out = np.zeros((len(counts), size))
    out[owner[inside], place[inside]] = np.floor(scale * values[inside])
    ids, labels = (np.asarray(batch[c].fill_null(0), dtype=np.int64) for c in ("vec_id", "label"))
    return ids[good], labels[good], out[good]


def _norms(x: np.ndarray) -> np.ndarray:
    """The norm of what is left of each row from every dimension on."""
    return np.sqrt(np.cumsum((x * x)[:, ::-1], axis=1)[:, ::-1])


def threshold_join(x: np.ndarray, y: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(i, j, score) of all pairs of rows whose inner product is at least
    `least[i]`. Rows hold whole numbers; their dimensions should come strongest
    first."""
    size = x.shape[1]
    none = np.zeros(0, dtype=np.int64)
    if not len(x) or not len(y) or not size:
        i, j = np.nonzero(np.broadcast_to((least <= 0)[:, None], (len(x), len(y))))
        return i, j, np.zeros(len(i), dtype=np.int64)
    rest_x, rest_y = _norms(x), _norms(y)
    cut = size
    if (least > 0).all():
        reach = (rest_x / least[:, None]).max(axis=0) * rest_y.max(axis=0)
        cut = int(np.argmax(reach < COVERED)) if (reach < COVERED).any() else size
    if float(rest_x[:, 0].max()) * float(rest_y[:, 0].max()) >= 2**52:
        # Too large for exact sums of floating-point numbers.
        x, y = x.astype(np.int64), y.astype(np.int64)
    scores = x[:, :cut] @ y[:, :cut].T
    if cut == size:
        i, j = np.nonzero(scores >= least[:, None])
        return i, j, scores[i, j].astype(np.int64)
    i, j = np.nonzero(scores + 1.000001 * rest_x[:, cut, None] * rest_y[None, :, cut] >= least[:, None])
    total = scores[i, j] + np.einsum("ij,ij->i", x[i, cut:], y[j, cut:])
    enough = total >= least[i]
    return (i[enough], j[enough], total[enough].astype(np.int64)) if len(i) else (none, none, none)


class Lists:
    """The best `k` (id, score) of each list: high scores first, then small ids."""

    def __init__(self, n: int, k: int):
        self.scores, self.ids = np.full((n, k), NONE), np.full((n, k), ALL)

    def add(self, lists: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        last, end = self.scores[lists, -1], self.ids[lists, -1]
        better = (scores > last) | (scores == last) & (ids < end)
        lists, ids, scores = lists[better], ids[better], scores[better]
        if not len(lists):
            return
        k, known = self.scores.shape[1], np.unique(lists)
        lists = np.concatenate((lists, np.repeat(known, k)))
        ids, scores = np.concatenate((ids, self.ids[known].ravel())), np.concatenate((scores, self.scores[known].ravel()))
        order = np.lexsort((ids, -(scores + 1), lists))
        lists = lists[order]
        first = np.searchsorted(lists, known)
        best = order[first[:, None] + np.arange(k)]
        self.scores[known], self.ids[known] = scores[best], ids[best]


def _search(vectors: DataFrame, anchors: dict[str, np.ndarray], same: bool, low: np.ndarray, high: np.ndarray, k: int, scale: int) -> DataFrame:
    """(list, id, score): for anchor i and window w, list i * windows + w has the
    best `k` rows of the same label, or of others, with scores from low[i, w] to
    high[i, w]. Each task keeps no more than its own best of each list."""
    given = vectors.sparkSession.sparkContext.broadcast((anchors, low, high))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, low, high = given.value
        windows, size = low.shape[1], anchors["vectors"].shape[1]
        # Strong dimensions first, so that little is left for the last ones.
        order = np.argsort(-(anchors["vectors"] ** 2).sum(axis=0), kind="stable")
        x, least = anchors["vectors"][:, order], low.min(axis=1)
        open_ = np.flatnonzero((low <= high).any(axis=1))
        best = Lists(low.size, k)
        for batch in batches:
            all_ids, all_labels, all_vectors = whole_vectors(batch, scale, size)
            for at in range(0, len(all_ids), ROWS):
                ids, labels, y = all_ids[at : at + ROWS], all_labels[at : at + ROWS], all_vectors[at : at + ROWS, order]
                for first in range(0, len(open_), ROWS):
                    own = open_[first : first + ROWS]
                    i, j, scores = threshold_join(x[own], y, least[own])
                    i = own[i]
                    fits = ((anchors["labels"][i] == labels[j]) == same) & (anchors["ids"][i] != ids[j])
                    i, j, scores = i[fits], j[fits], scores[fits]
                    for w in range(windows):
                        inside = (low[i, w] <= scores) & (scores <= high[i, w])
                        best.add(i[inside] * windows + w, ids[j[inside]], scores[inside])
        lists, place = np.nonzero(best.scores > NONE)
        yield pa.RecordBatch.from_arrays([pa.array(lists), pa.array(best.ids[lists, place]), pa.array(best.scores[lists, place])], ["list", "id", "score"])

    found = vectors.mapInArrow(run, "list long, id long, score long")
    return found.withColumn("rank", F.expr("row_number() over (partition by list order by score desc, id)")).where(F.col("rank") <= k)


def _guesses(anchors: dict[str, np.ndarray], same: bool, low: np.ndarray, high: np.ndarray, k: int) -> np.ndarray:
    """Thresholds to try, highest first, for each list: the best and the k-th best
    score in its window among some anchors, which are rows themselves, and `low`."""
    out = np.repeat(low[None], 3, axis=0)
    guides = slice(0, GUIDES)
    for first in range(0, len(low), ROWS):
        own = slice(first, first + ROWS)
        scores = (anchors["vectors"][own] @ anchors["vectors"][guides].T).astype(np.int64)
        fits = ((anchors["labels"][own, None] == anchors["labels"][None, guides]) == same) & (anchors["ids"][own, None] != anchors["ids"][None, guides])
        for w in range(low.shape[1]):
            inside = np.where(fits & (scores >= low[own, w, None]) & (scores <= high[own, w, None]), scores, low[own, w, None])
            ranked = -np.sort(-inside, axis=1)
            out[0, own, w] = ranked[:, 0]
            if ranked.shape[1] >= k:
                out[1, own, w] = ranked[:, k - 1]
    return out


def _filled(vectors: DataFrame, anchors: dict[str, np.ndarray], same: bool, low: np.ndarray, high: np.ndarray, k: int, scale: int) -> Iterator[DataFrame]:
    """Tables of (list, id, score, rank) that together hold every list once, full
    or with all rows of its window. Thresholds fall for lists that aren't full."""
    waiting = low <= high
    for least in _guesses(anchors, same, low, high, k):
        if not waiting.any():
            return
        floor = np.where(waiting, least, ALL)
        found = stored(_search(vectors, anchors, same, floor, np.where(waiting, high, NONE), k, scale), "lists")
        done = waiting & (least <= low)
        full = found.where(F.col("rank") == k).select("list").toArrow()["list"].to_numpy()
        done.ravel()[full] = True
        ended = found.sparkSession.createDataFrame(pa.table({"list": pa.array(np.flatnonzero(done & waiting), pa.int64())}))
        yield found.join(F.broadcast(ended), "list")
        waiting &= ~done


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, window: tuple[int, int] = (80, 100), scale: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    `vectors` has vec_id, label and embedding; rows for which `anchors` holds are
    the anchors. Components count as whole numbers, floor(scale * x), and a score
    is the inner product of two rows. For each anchor and each of its `positives`
    best rows of the same label, the `negatives` best rows of other labels are
    given whose score lies within `window`, in percent of the positive's score.
    Ties go to the smaller vec_id; where there are fewer rows, all are given.

    Rows without an id, a label or a vector, or with a null or non-finite
    component, take no part. Short vectors count as if filled with zeros. Rows
    that share an anchor's id are never its partners; other repeated rows count
    each. Anchors are taken in groups of GROUP, which bounds what the driver
    holds and broadcasts; each group is searched for in all rows.
    """
    spark, path = vectors.sparkSession, new_run_folder(vectors.sparkSession, "hard-negatives")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "embedding")
    chosen = stored(with_dense_ids(rows.where(anchors), "number", 0, ["vec_id"]), "anchors")
    spark.createDataFrame([], RESULT).write.parquet(path)
    for first in range(0, chosen.count(), GROUP):
        table = chosen.where(F.col("number").between(first + 1, first + GROUP)).orderBy("number").toArrow()
        ids, labels, values = whole_vectors(table, scale)
        if not len(ids):
            continue
        group = {"ids": ids, "labels": labels, "vectors": values}
        best, scores = np.full((len(ids), positives), ALL), np.full((len(ids), positives), NONE)
        everything = np.full((len(ids), 1), NONE + 1), np.full((len(ids), 1), ALL)
        for part in _filled(rows, group, True, *everything, positives, scale):
            lists, partner, score, rank = (c.to_numpy() for c in part.select("list", "id", "score", "rank").toArrow().columns)
            best[lists, rank - 1], scores[lists, rank - 1] = partner, score
        found = scores > NONE
        whole, rest = np.divmod(np.where(found, scores, 0), 100)
        low = np.where(found, window[0] * whole - (-window[0] * rest // 100), ALL)
        high = np.where(found, window[1] * whole + window[1] * rest // 100, NONE)
        pairs = spark.createDataFrame(pa.table({
            "list": pa.array(np.arange(best.size)), "anchor_id": pa.array(np.repeat(ids, positives)),
            "positive_id": pa.array(best.ravel()), "positive_score": pa.array(scores.ravel()),
        }))
        for part in _filled(rows, group, False, low, high, negatives, scale):
            named = part.join(F.broadcast(pairs), "list")
            named.select(
                "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
            ).write.mode("append").parquet(path)
    return spark.read.schema(RESULT).parquet(path)
