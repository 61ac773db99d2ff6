"""Small documents made up for the tests, with odd rows."""

from __future__ import annotations

import os
import random

import pytest

WORDS = "the a of river stone light under over quick brown fox jumps lazy dog Ärger café 漢字 x1 don't stop, now".split()


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", str(rng.randint(0, 999))]) for _ in range(n))


@pytest.fixture(scope="session")
def rows() -> list[tuple[int | None, str | None]]:
    rng = random.Random(5)
    base, passage = sentence(rng, 120), sentence(rng, 60)
    out: list[tuple[int | None, str | None]] = [(i, sentence(rng, rng.randint(1, 90))) for i in range(40)]
    out += [(100 + i, base) for i in range(12)]
    for i in range(12):  # near copies with some words changed
        words = base.split()
        for _ in range(i):
            words[rng.randrange(len(words))] = "changed"
        out.append((200 + i, " ".join(words)))
    out += [(300 + i, f"{sentence(rng, 20)}\n{passage}\n{sentence(rng, 20)}") for i in range(6)]
    out += [(400, None), (401, ""), (402, " \t\n"), (403, "two words"), (404, "TWO WORDS"), (None, "no id here"), (405, "ab " * 4000), (3, out[3][1])]
    return out


@pytest.fixture(scope="session")
def documents(spark, rows):
    """The rows with further columns, whose names operators use inside too."""
    data = [(i, t, "en", len(t or ""), 7, "x") for i, t in rows]
    return spark.createDataFrame(data, "doc_id long, text string, lang string, n_chars long, component long, node string").repartition(3)


@pytest.fixture(scope="session")
def tokenizers_folder() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder
