"""Byte-pair encoding of whole texts, word by word.

Both encoders read a tokenizer file in the JSON format of the `tokenizers`
library and give the ids of that library, with special tokens recognised in the
text and none added. Ids come as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from functools import lru_cache
from heapq import heapify, heappop, heappush

import regex
import tiktoken

#: Words kept with their ids in one Python process. Beyond that, words not met
#: again while as many others arrive are forgotten.
KNOWN_WORDS = 300_000

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class _Known(dict):
    """Looks a word up, or encodes and remembers it."""

    def __init__(self, encode):
        super().__init__()
        self.encode, self.older = encode, {}

    def __missing__(self, word):
        found = self.older.get(word)
        if found is None:
            found = self.encode(word)
        if len(self) >= KNOWN_WORDS:
            self.older = dict(self)
            self.clear()
        self[word] = found
        return found


def _added(spec: dict) -> tuple[re.Pattern | None, dict[str, int]]:
    ids = {t["content"]: t["id"] for t in spec["added_tokens"]}
    return re.compile("(" + "|".join(map(re.escape, ids)) + ")") if ids else None, ids


class WordBpe:
    """Lower-case vocabulary with marked word ends; white space is dropped."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.vocab, self.end = model["vocab"], model["end_of_word_suffix"]
        self.names = {i: t for t, i in self.vocab.items()}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.ranks, self.joined = {}, []
        for rank, (a, b) in enumerate(pairs):
            self.ranks[self.vocab[a], self.vocab[b]] = rank
            self.joined.append(self.vocab[a + b])
        self.split = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special, self.special_ids = _added(spec)
        self.inner = [self.vocab[s] for s in byte_symbols()]
        self.final = [self.vocab[s + self.end] for s in byte_symbols()]
        self.known = _Known(self._word)

    def merge(self, piece: str) -> list[int]:
        """Join the neighbours of lowest rank until no pair has a rank."""
        symbols, inner, ranks = piece.encode(), self.inner, self.ranks
        ids = [inner[b] for b in symbols]
        ids[-1] = self.final[symbols[-1]]
        last = len(ids)
        queue = [ranks[pair] << 32 | i for i, pair in enumerate(zip(ids, ids[1:])) if pair in ranks]
        if not queue:
            return ids
        after, before = list(range(1, last + 1)), list(range(-1, last - 1))
        heapify(queue)
        rank_of, joined_by = ranks.get, self.joined
        while queue:
            entry = heappop(queue)
            i, rank = entry & 0xFFFFFFFF, entry >> 32
            j = after[i]
            if j == last or rank_of((ids[i], ids[j])) != rank:
                continue  # a neighbour has changed since this entry was made
            ids[i] = joined = joined_by[rank]
            ids[j] = -1
            k = after[i] = after[j]
            if k < last:
                before[k] = i
                if (found := rank_of((joined, ids[k]))) is not None:
                    heappush(queue, found << 32 | i)
            if i and (found := rank_of((ids[before[i]], joined))) is not None:
                heappush(queue, found << 32 | before[i])
        return [i for i in ids if i >= 0]

    def _word(self, word: str) -> tuple[bytes, bytes]:
        lower = word.lower() if word.isascii() else unicodedata.normalize("NFC", word).replace("Σ", "σ").lower()
        pieces = None if lower.isalpha() else self.split.findall(lower)
        if pieces is None or pieces == [lower]:
            ids, names = self.merge(lower), self.names
            return array("I", ids).tobytes(), " ".join([names[i] for i in ids]).encode()
        found = [self.known[piece] for piece in pieces]
        return b"".join([ids for ids, _ in found]), b" ".join([name for _, name in found])

    def encode(self, text: str) -> tuple[bytes, bytes]:
        """The ids of a text, and the text that these ids decode to."""
        found = []
        for part in self.special.split(text) if "<" in text else [text]:
            if part in self.special_ids:
                found.append((self.special_ids[part].to_bytes(4, "little"), part.encode()))
            else:
                # str.split() also cuts at four control characters that count as text here
                words = part.split() if part.isascii() and part.isprintable() else regex.split(r"\s+", part)
                known = self.known
                found += [known[w] for w in words if w]
        return b"".join([ids for ids, _ in found]), b" ".join([name for _, name in found if name])


class ByteBpe:
    """Byte-level vocabulary that keeps white space."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.special, self.special_ids = _added(spec)
        number = {s: b for b, s in enumerate(byte_symbols())}
        ranks = {bytes(number[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in self.special_ids}
        self.encoding = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.wide = re.compile(r" (?:\s|$)")
        self.first, self.later = _Known(self._word), _Known(lambda word: self._word(" " + word))

    def _word(self, word: str) -> bytes:
        return array("I", self.encoding.encode_ordinary(word)).tobytes()

    def encode(self, text: str) -> bytes:
        found = []
        for part in self.special.split(text) if "<" in text else [text]:
            if part in self.special_ids:
                found.append(self.special_ids[part].to_bytes(4, "little"))
                continue
            # No token reaches over a space that a character other than white space follows.
            words = re.split(r" (?=\S)", part) if self.wide.search(part) else part.split(" ")
            later = self.later
            found.append(self.first[words[0]])
            found += [later[w] for w in words[1:]]
        return b"".join(found)


@lru_cache(maxsize=2)
def word_bpe(path: str) -> WordBpe:
    return WordBpe(path)


@lru_cache(maxsize=2)
def byte_bpe(path: str) -> ByteBpe:
    return ByteBpe(path)
