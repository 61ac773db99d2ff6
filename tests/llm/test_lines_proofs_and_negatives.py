"""Common lines, manifests and hard negatives against plain versions."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ticketyard.llm import hard_negatives as negatives
from ticketyard.llm.common_lines import drop_common_lines
from ticketyard.llm.dataset_manifest import FIELDS, manifest, verify_copies

SPACE = " \t\n\v\f\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def line_rows() -> list[tuple[int | None, str | None]]:
    """Made-up documents with a licence line, a line with capitals outside ASCII,
    lines right at the limits, and odd rows."""
    licence, accents = "Licensed under the Example License, all rights kept", "ÄRGER über die Straße von Nord nach Süd, İstanbul 漢字 x"
    out: list[tuple[int | None, str | None]] = []
    for i in range(12):
        lines = [f"own line {i}", licence.upper() if i % 2 else f"\t {licence}\v", "short", f"text {i} " * 9]
        out.append((i, "\n".join(lines * (1 + i % 3))))
    out += [(20 + i, f"{'x' * 40}\r\n{'y' * 39}\n{'z' * 41 if i < 4 else ''}\n{accents}") for i in range(5)]
    out += [(30, "ärger über die Straße von Nord nach Süd, İstanbul 漢字 x"), (31, None), (32, ""), (33, "\n"), (34, f"{licence}\n"), (34, f"{licence}\n")]
    return out + [(None, f"{licence}\nno id"), (40, "\n".join(f"row {i % 7} {licence}" for i in range(3000)))]


def test_common_lines_match_a_plain_version(spark):
    rows = line_rows()
    key = lambda line: line.strip(SPACE).translate(LOWER)
    found_in = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(key(line)) >= 40:
                found_in[key(line)].add(doc_id)
    expected = Counter()
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(found_in[key(x)]) < 5 or max(found_in[key(x)]) == doc_id]
        expected[doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)] += 1
    table = spark.createDataFrame([(i, t, "a", 1) for i, t in rows], "doc_id long, text string, id string, position int").repartition(4)
    found = Counter(tuple(r) for r in drop_common_lines(table).collect())
    assert found == expected and sum(n * r[3] for r, n in found.items()) > 20
    assert drop_common_lines(table.limit(0)).count() == 0


def plain_digest(parts: list[str]) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root of some leaves, and the siblings above each leaf."""
    paths: list[list[tuple[str, str]]] = [[] for _ in leaves]
    places, level = list(range(len(leaves))), leaves
    while len(level) > 1:
        for leaf, at in enumerate(places):
            run = at // 8 * 8
            paths[leaf].append(("".join(level[run:at]), "".join(level[at + 1 : run + 8])))
        level = [plain_digest(level[i : i + 8]) for i in range(0, len(level), 8)]
        places = [at // 8 for at in places]
    return level[0], paths


@pytest.mark.parametrize("sizes", [(1,), (9, 1), (700, 64, 8, 2), (4100, 513)])
def test_manifest_matches_a_plain_tree(spark, sizes):
    langs = [None, "en", "", "é"]
    rows = [(i * 4 + k, None if i % 5 == 0 else f"s{k}", langs[k], i if i % 7 else None, None if i == 3 else f"Text {i} ü") for k, n in enumerate(sizes) for i in range(n)]
    table = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, source string, lang string, n_chars long, text string, tree int").repartition(5)
    copies = table.withColumn("text", F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text"))).where("doc_id <> 8")
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda r: r[0]):
        groups[row[2]].append((row, plain_digest([field(v) for v in row])))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([leaf for _, leaf in groups[g]]) for g in order}
    root, above = plain_tree([trees[g][0] for g in order])
    expected = {}
    for place, g in enumerate(order):
        subroot, paths = trees[g]
        for (row, leaf), path in zip(groups[g], paths):
            path = path + above[place]
            node = plain_digest([field(v.lower() if v and row[0] % 3 == 0 and i == 4 else v) for i, v in enumerate(row)])
            for left, right in path:
                node = plain_digest([left, node, right])
            node = None if row[0] == 8 else node
            expected[row[0]] = (leaf, subroot, root, plain_digest([a + b for a, b in path]), node, node == root)
    found = {r[0]: tuple(r[1:]) for r in verify_copies(table, copies).collect()}
    assert found == expected


def test_manifest_of_odd_tables(spark, documents):
    table = documents.withColumn("source", F.lit(None).cast("string"))
    found = manifest(table).collect()
    assert len(found) == table.count() and len({r.root for r in found}) == 1
    assert {r.root for r in manifest(table.repartition(7), fields=FIELDS).collect()} == {found[0].root}
    assert manifest(table.limit(0)).count() == 0


def plain_negatives(rows: list[tuple], scale: int = 256) -> set[tuple]:
    good = [(i, label, [int(np.floor(scale * float(v))) for v in vector]) for i, label, vector in rows
            if None not in (i, label, vector) and all(v is not None and np.isfinite(v) for v in vector)]
    dot = lambda a, b: sum(p * q for p, q in zip(a, b))
    out = set()
    for anchor, label, vector in good:
        if anchor % 10:
            continue
        scored = sorted(((-dot(vector, v), i, own) for i, own, v in good if i != anchor))
        for positive, partner in [(-s, i) for s, i, own in scored if own == label][:5]:
            fits = [(i, -s) for s, i, own in scored if own != label and 80 * positive <= -100 * s <= 100 * positive]
            out |= {(anchor, partner, rank, i, positive, s) for rank, (i, s) in enumerate(fits[:5], 1)}
    return out


@pytest.mark.parametrize("kind", ["spread", "copies", "few", "large"])
def test_hard_negatives_match_a_plain_search(spark, monkeypatch, kind):
    rng = np.random.default_rng(3)
    monkeypatch.setattr(negatives, "GROUP", 17)
    n = 12 if kind == "few" else 400
    vectors = rng.normal(size=(n, 12)) * (1e6 if kind == "large" else 0.3)
    if kind == "copies":
        vectors[::3] = vectors[0]
    rows = [(i, int(rng.integers(0, 4)), v.astype(np.float32).tolist()) for i, v in enumerate(vectors)]
    rows += [(1000, None, rows[0][2]), (1010, 1, None), (1020, 1, [None, *rows[1][2][1:]]), (1030, 2, [float("nan"), *rows[1][2][1:]]), (None, 1, rows[2][2]), (1040, 1, [1.0, 0.5]), (1050, 2, [])]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, label int, embedding array<float>, list string, id int").repartition(3)
    found = negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    expected = plain_negatives(rows)
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
    assert kind == "few" or len(expected) > 100


def test_hard_negatives_of_an_empty_table(spark):
    assert negatives.hard_negatives(spark.createDataFrame([], "vec_id long, label int, embedding array<float>"), F.lit(True)).count() == 0


def test_threshold_join_leaves_dimensions_out_of_the_index():
    rng = np.random.default_rng(8)
    x, y = (np.floor(rng.normal(size=(n, 40)) * 100 * 0.8 ** np.arange(40)) for n in (30, 500))
    least = np.sort(x @ y.T, axis=1)[:, -7].astype(np.int64)
    i, j, scores = negatives.threshold_join(x, y, least)
    assert set(zip(i.tolist(), j.tolist())) == set(zip(*(a.tolist() for a in np.nonzero(x @ y.T >= least[:, None]))))
    assert (scores == (x @ y.T)[i, j]).all()
