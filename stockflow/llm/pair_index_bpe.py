"""Byte-pair encoding of many words at once through an index of pairs.

All words of a batch lie in one array of symbols with links between
neighbours.  An index maps every mergeable pair to its positions.  Ranks are
taken in ascending order; each merges all its positions in one step and enters
the pairs that this creates.  A batch costs one step for each rank that occurs
in it, however many words hold the pair.
"""

from __future__ import annotations

import heapq
import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import functions as F

from stockflow.llm.words import portions

#: Words a task remembers, about 200 bytes each; beyond, it starts afresh.
REMEMBERED = 300_000
#: Texts whose new words are merged together.
PART_BYTES = 6_000_000

# The published split of byte-level vocabularies: contractions, letters, numbers,
# marks, each with one space before, and white space.
_SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# The same for texts of ASCII characters alone, which the standard library splits faster.
_SPLIT_ASCII = re.compile(r"'(?:[stmd]|re|ve|ll)| ?(?:[A-Za-z]++|[0-9]++|[^\t-\r A-Za-z0-9]++)"
                          r"|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]++")


def _split(text: str) -> list[str]:
    return (_SPLIT_ASCII if text.isascii() else _SPLIT).findall(text)


def _byte_characters() -> dict[int, str]:
    """The printable character by which vocabulary files write each byte."""
    plain = [b for b in range(256) if chr(b).isprintable() and not chr(b).isspace() and b != 0xAD]
    others = (b for b in range(256) if b not in set(plain))
    return {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(others)}


class PairIndex:
    """Merges of a vocabulary file; ``end`` marks the last symbol of a word, if the file has such."""

    def __init__(self, content: str) -> None:
        model = json.loads(content)["model"]
        vocab, end = model["vocab"], model.get("end_of_word_suffix") or ""
        character = _byte_characters()
        self.inner = np.array([vocab[character[b]] for b in range(256)], dtype=np.int64)
        self.last = np.array([vocab[character[b] + end] for b in range(256)], dtype=np.int64)
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        left = np.array([vocab[a] for a, _ in merges], dtype=np.int64)
        right = np.array([vocab[b] for _, b in merges], dtype=np.int64)
        self.left, self.right = left.tolist(), right.tolist()
        self.joined = [vocab[a + b] for a, b in merges]
        keys = left << 32 | right
        order = np.argsort(keys, kind="stable")
        self.keys = np.append(keys[order], np.iinfo(np.int64).max)
        # Ranks of 16 bits, if they suffice, are sorted in linear time.
        self.ranks = order.astype(np.min_scalar_type(len(keys)))

    def _mergeable(self, places: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places whose pair merges, and its rank there."""
        key = left << 32 | right
        at = np.searchsorted(self.keys, key)
        found = np.flatnonzero(self.keys[at] == key)
        return places[found], self.ranks[at[found]]

    def encode(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word as little-endian unsigned 32-bit bytes."""
        data = np.frombuffer(b"".join(words), dtype=np.uint8)
        n = len(data)
        ends = np.cumsum([len(w) for w in words], dtype=np.int64)
        if not n:
            return [b""] * len(words)
        symbol = np.append(self.inner[data], -1)
        final = ends[np.diff(ends, prepend=0) > 0] - 1
        symbol[final] = self.last[data[final]]
        # Position n stands for "no neighbour"; its symbol is in no pair.
        following = np.arange(1, n + 2)
        following[final] = following[n] = n
        before = np.arange(-1, n)
        before[0] = n
        before[final + 1] = n
        index: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def enter(places: np.ndarray) -> None:
            places, rank = self._mergeable(places, symbol[places], symbol[following[places]])
            if not len(rank):
                return
            order = np.argsort(rank, kind="stable")
            places, rank = places[order], rank[order]
            cuts = np.flatnonzero(rank[1:] != rank[:-1]) + 1
            for start, stop in zip([0, *cuts.tolist()], [*cuts.tolist(), len(rank)]):
                own = int(rank[start])
                if own not in index:
                    index[own] = []
                    heapq.heappush(active, own)
                index[own].append(places[start:stop])

        enter(np.arange(n))
        while active:
            rank = heapq.heappop(active)
            lists = index.pop(rank)
            at = lists[0] if len(lists) == 1 else np.concatenate(lists)
            left, right = self.left[rank], self.right[rank]
            at = at[(symbol[at] == left) & (symbol[following[at]] == right)]
            if left == right or len(lists) > 1:
                at = np.unique(at)
            if left == right and len(at) > 1:  # of a run of equal symbols, every other pair merges
                step = np.arange(len(at))
                fresh = np.append(True, following[at[:-1]] != at[1:])
                at = at[(step - np.maximum.accumulate(np.where(fresh, step, 0))) % 2 == 0]
            if not len(at):
                continue
            gone = following[at]
            after = following[gone]
            symbol[at], symbol[gone] = self.joined[rank], -1
            following[at] = after
            before[after] = at
            earlier = before[at]
            enter(np.concatenate([earlier[earlier < n], at[after < n]]))
        ids = symbol[:n]
        keep = ids >= 0
        out = ids[keep].astype("<u4").tobytes()
        stops = (np.append(0, np.cumsum(keep))[ends] * 4).tolist()
        return [out[a:b] for a, b in zip([0, *stops], stops)]


class ByteTokenizer:
    """Encoding and decoding of a byte-level vocabulary file, with its added tokens."""

    def __init__(self, content: str) -> None:
        file = json.loads(content)
        self.pairs = PairIndex(content)
        self.added = {t["content"]: np.array([t["id"]], dtype="<u4").tobytes() for t in file["added_tokens"]}
        self.split_added = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")") \
            if self.added else None
        byte = {c: b for b, c in _byte_characters().items()}
        size = max([*file["model"]["vocab"].values(), *(t["id"] for t in file["added_tokens"])]) + 1
        self.pieces = [b""] * size
        for token, k in file["model"]["vocab"].items():
            self.pieces[k] = bytes(map(byte.__getitem__, token)) if all(c in byte for c in token) else token.encode()
        for t in file["added_tokens"]:
            self.pieces[t["id"]] = t["content"].encode()
        self.known: dict[str, bytes] = {}

    def _words(self, text: str) -> list[str]:
        if self.split_added is None or not any(t in text for t in self.added):
            return _split(text)
        out = []
        for part in self.split_added.split(text):
            out += [part] if part in self.added else _split(part)
        return out

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit bytes; null as an empty text."""
        split = [self._words(t or "") for t in texts]
        if len(self.known) > REMEMBERED or not self.known:
            self.known = dict(self.added)
        known = self.known
        new = [w for w in set().union(*split) if w not in known]
        known.update(zip(new, self.pairs.encode([w.encode() for w in new])))
        return [b"".join(map(known.__getitem__, words)) for words in split]

    def decode(self, ids: bytes) -> str:
        """Text of ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.pieces.__getitem__, np.frombuffer(ids, dtype="<u4").tolist())).decode(errors="replace")


@lru_cache(maxsize=2)
def _loaded(content: str) -> ByteTokenizer:
    """One for each worker process, which keeps the words it has met."""
    return ByteTokenizer(content)


def bpe_encoder(content: str):
    """A column function of a text: its ids as little-endian unsigned 32-bit binary.

    ``content`` is that of a byte-level tokenizer file.  Null and empty texts
    have no ids.
    """

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        tokenizer = _loaded(content)
        return pa.array([ids for part in portions(texts, PART_BYTES)
                         for ids in tokenizer.encode(part.to_pylist())], pa.binary())

    return encode


def bpe_decoder(content: str):
    """A column function of such a binary: its text; null stays null."""

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        tokenizer = _loaded(content)
        return pa.array([None if x is None else tokenizer.decode(x) for x in ids.to_pylist()], pa.string())

    return decode
