"""Alignment of two tokenizers over a corpus.

Both token sequences of a text cover the same bytes.  Every token points to the
farthest-right token that overlaps it.  Doubling these pointers, for all tokens
of many texts at once, takes each token to the end of its group: the shortest
stretch that both tokenizers close at the same byte.  Tokens of the two
sides that overlap are links.  How many texts hold a pair of ids linked is
counted over the whole corpus, so that each link can be judged by how
usual it is.

Both tokenizers close a token before every space that follows a character other than
white space.  Such a stretch, mostly a word, is therefore aligned once and
remembered; texts are put together from their words.

Texts are dealt with in blocks.  A block keeps its distinct pairs once, and its
texts refer to them by number.  Only the distinct pairs of blocks meet in the
corpus-wide count, and each block gets back the counts of its own pairs.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.llm.pair_index_bpe import _byte_characters
from stockflow.llm.words import portions
from stockflow.session import materialize, run_folder

#: Texts whose pairs are kept together, and texts whose new words are aligned together.
BLOCK_BYTES, PART_BYTES = 4_000_000, 500_000
#: Words a task remembers, and characters in them; beyond, it starts afresh.
REMEMBERED, REMEMBERED_CHARS = 300_000, 10_000_000

_WORDS = re.compile(r"(?s) .*?\S(?= )|.+")

_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_TEXTS = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs binary, times binary"
_BLOCKS = "block long, pair array<long>, texts array<int>"


class Tokenizers:
    """A byte-level vocabulary file (A) and a sentencepiece model with byte fallback (B)."""

    def __init__(self, byte_level: str, pieces: bytes) -> None:
        file, byte = json.loads(byte_level), {c: b for b, c in _byte_characters().items()}
        added = {t["content"] for t in file["added_tokens"]}
        ranks = {bytes(map(byte.__getitem__, token)): k for token, k in file["model"]["vocab"].items() if token not in added}
        joined = [file["model"]["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in file["model"]["merges"]]
        if joined != sorted(joined):
            raise ValueError("the ids of this vocabulary do not follow its merges")
        self.a = tiktoken.Encoding("byte-level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.bytes_a = [b""] * (max(ranks.values()) + 1)
        for token, k in ranks.items():
            self.bytes_a[k] = token
        self.bytes_b = [bytes([int(self.b.id_to_piece(k)[3:5], 16)]) if self.b.is_byte(k)
                        else self.b.id_to_piece(k).replace("▁", " ").encode() for k in range(self.b.get_piece_size())]
        if any(re.search(r"\S ", x.decode(errors="replace")) for x in self.bytes_a + self.bytes_b):
            raise ValueError("tokens of this vocabulary reach across words")
        self.size_a, self.size_b = (np.array(list(map(len, x)), dtype=np.int64) for x in (self.bytes_a, self.bytes_b))
        # How each id is written: A inside a group and before B, then B inside a group and at its end.
        n, m = len(self.bytes_a), len(self.bytes_b)
        self.written = [b"%d%s" % (k, mark) for size, marks in ((n, (b",", b"|")), (m, (b",", b";")))
                        for mark in marks for k in range(size)]

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids by A and B of all words, and where each word ends in their bytes.

        Words start with a space.  A word has no ids, and no bytes, if a tokenizer does not keep its bytes.
        """
        ends = np.cumsum([len(w.encode()) for w in words])
        whole = "".join(words)
        a = self.a.encode_to_numpy(whole, disallowed_special=()).astype(np.int64)
        b = self.b.encode(whole[1:], num_threads=1)
        if whole and b"".join(map(self.bytes_b.__getitem__, b)) != whole.encode():
            if len(words) == 1:
                return a[:0], a[:0], np.zeros(1, np.int64)
            half = len(words) // 2
            parts = self.encode(words[:half]), self.encode(words[half:])
            ends = [parts[0][2], parts[1][2] + parts[0][2][-1]]
            return *(np.concatenate([parts[0][k], parts[1][k]]) for k in (0, 1)), np.concatenate(ends)
        return a, np.array(b, dtype=np.int64), ends


def group_ends(ends_a: np.ndarray, ends_b: np.ndarray) -> np.ndarray:
    """For every token of A, then of B, the A token that ends its group.

    The arguments are the ends of the tokens; both sides cover the same bytes.
    """
    n = len(ends_a)
    over_a, over_b = np.searchsorted(ends_b, ends_a), np.searchsorted(ends_a, ends_b)
    # Where both sides end at one byte, the A token is the last of its group and points to itself.
    closed = ends_b[over_a] == ends_a
    to = np.concatenate([np.where(closed, np.arange(n), n + over_a), over_b])
    while True:
        onward = to[to]
        if np.array_equal(onward, to):
            return to
        to = onward


@dataclass
class Aligned:
    """Some words: the tokens of both sides, groups and links of each, its groups in writing, and the ids of each link.

    A word without tokens has zeros.
    """

    counts: np.ndarray  # four rows
    written: list[bytes]
    pairs: np.ndarray


def align(words: list[str], tokenizers: Tokenizers) -> Aligned:
    """Align all words at once."""
    a, b, last = tokenizers.encode(words)
    if not len(a):
        return Aligned(np.zeros((4, len(words)), np.int64), [b""] * len(words), a)
    ends_a, ends_b = np.cumsum(tokenizers.size_a[a]), np.cumsum(tokenizers.size_b[b])
    to = group_ends(ends_a, ends_b)
    group = np.cumsum(np.append(0, to[:len(a)] == np.arange(len(a))))[to]  # groups are numbered in text order
    of_a, of_b = group[:len(a)], group[len(a):]
    closes_a, closes_b = (np.append(x[1:] != x[:-1], True) for x in (of_a, of_b))
    # A group is written as its A tokens, then its B tokens.
    place_a = np.arange(len(a)) + np.searchsorted(of_b, of_a)
    place_b = np.arange(len(b)) + np.searchsorted(of_a, of_b, side="right")
    written = np.empty(len(a) + len(b), dtype=np.int64)
    written[place_a] = a + len(tokenizers.bytes_a) * closes_a
    written[place_b] = b + len(tokenizers.bytes_b) * closes_b + 2 * len(tokenizers.bytes_a)
    # Words without tokens end where the one before does; the first word that ends at a byte owns what ends there.
    n_a, n_b = (np.bincount(np.searchsorted(last, x), minlength=len(words)) for x in (ends_a, ends_b))
    stops = np.cumsum(n_a + n_b).tolist()
    groups = [b"".join(map(tokenizers.written.__getitem__, written[i:k].tolist()))[:-1] for i, k in zip([0, *stops], stops)]

    # Between two neighbouring token ends of either side lies exactly one overlap.
    cuts = np.union1d(ends_a, ends_b)
    pair = a[np.searchsorted(ends_a, cuts)] << 32 | b[np.searchsorted(ends_b, cuts)]
    closing = ends_a[to[:len(a)] == np.arange(len(a))]
    n_groups, n_links = (np.bincount(np.searchsorted(last, x), minlength=len(words)) for x in (closing, cuts))
    return Aligned(np.stack([n_a, n_b, n_groups, n_links]), groups, pair)


class Words:
    """Words met so far, by number, with their alignment."""

    def __init__(self, tokenizers: Tokenizers) -> None:
        self.tokenizers = tokenizers
        self.clear()

    def clear(self) -> None:
        self.number: dict[str, int] = {}
        self.chars = 0
        self.aligned = Aligned(np.zeros((4, 0), np.int64), [], np.zeros(0, np.int64))

    def read(self, texts: list[str | None]) -> list[np.ndarray]:
        """The words of each text by number."""
        split = [_WORDS.findall(" " + t) if t else [] for t in texts]
        for words in split:
            if len(words) > 1 and words[-1].isspace():  # white space at the end belongs to the word before
                words[-2:] = ["".join(words[-2:])]
        new = [w for w in set().union(*split) if w not in self.number]
        if new:
            # Words that end in white space could merge with the next one; a text has at most one, its last.
            new.sort(key=lambda w: w[-1].isspace())
            firm = sum(not w[-1].isspace() for w in new)
            for part in [new[:firm], *([w] for w in new[firm:])]:
                self._learn(part)
        return [np.array(list(map(self.number.__getitem__, words)), dtype=np.int64) for words in split]

    def _learn(self, new: list[str]) -> None:
        if new:
            self.number.update(zip(new, range(len(self.number), len(self.number) + len(new))))
            self.chars += sum(map(len, new))
            found, old = align(new, self.tokenizers), self.aligned
            self.aligned = Aligned(np.concatenate([old.counts, found.counts], axis=1), old.written + found.written,
                                   np.concatenate([old.pairs, found.pairs]))


@lru_cache(maxsize=1)
def _words(byte_level: str, pieces: bytes) -> Words:
    """One for each worker process."""
    return Words(Tokenizers(byte_level, pieces))


def _packed(numbers: np.ndarray) -> bytes:
    """Small numbers as bytes that compress well: first all low bytes, then all second ones, and so on."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, dtype=np.uint8).reshape(4, -1).T.copy().view("<u4").ravel().astype(np.int64)


def _aligner(byte_level: str, pieces: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _words(byte_level, pieces)
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            at = 0
            for texts in portions(batch["text"], BLOCK_BYTES):
                yield from _block(batch["id"].slice(at, len(texts)), texts, block, words)
                at, block = at + len(texts), block + 1

    return run


def _block(ids: pa.Array, texts: pa.Array, block: int, words: Words) -> Iterator[pa.RecordBatch]:
    """The rows of the texts, then one row with the pairs of the block."""
    if len(words.number) > REMEMBERED or words.chars > REMEMBERED_CHARS:
        words.clear()
    read = [own for part in portions(texts, PART_BYTES) for own in words.read(part.to_pylist())]
    known = words.aligned
    # A word without tokens is one whose bytes a tokenizer does not keep; then its text has none either.
    read = [own if known.counts[0, own].all() else own[:0] for own in read]
    written = [b";".join(map(known.written.__getitem__, own.tolist())) for own in read]
    sizes = np.array(list(map(len, read)))
    text, word = np.repeat(np.arange(len(read)), sizes), np.concatenate([np.zeros(0, np.int64), *read])
    counts = [np.bincount(text, c[word], minlength=len(read)).astype(np.int64) for c in known.counts]

    # The distinct pairs of the block, and by number those of each text with their occurrences.
    size = max(1, len(known.written))
    uses, times = np.unique(text * size + word, return_counts=True)
    text, word = np.divmod(uses, size)
    own, word = np.unique(word, return_inverse=True)
    links = known.counts[3, own]
    every, number = np.unique(known.pairs[_runs(np.cumsum(known.counts[3])[own] - links, links)], return_inverse=True)
    at, n = (np.cumsum(links) - links)[word], links[word]
    size = max(1, len(every))
    uses, same = np.unique(np.repeat(text, n) * size + number[_runs(at, n)], return_inverse=True)
    times = np.bincount(same, np.repeat(times, n), minlength=len(uses)).astype(np.int64)
    text, number = np.divmod(uses, size)

    cuts = np.searchsorted(text, np.arange(len(ids) + 1)).tolist()
    rows = [ids, *map(pa.array, counts), pa.array([hashlib.sha256(x).hexdigest() if x else "" for x in written]),
            pa.array([_packed(np.diff(number[i:k], prepend=0)) for i, k in zip(cuts, cuts[1:])], pa.binary()),
            pa.array([_packed(times[i:k]) for i, k in zip(cuts, cuts[1:])], pa.binary()),
            pa.array(np.full(len(ids), block)), pa.nulls(len(ids), pa.list_(pa.int64())),
            pa.nulls(len(ids), pa.list_(pa.int32()))]
    names = ["id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times", "block", "pair", "texts"]
    out = pa.RecordBatch.from_arrays(rows, names)
    yield out
    if len(every):
        own = {"block": pa.array([block]), "pair": pa.array([every], pa.list_(pa.int64())),
               "texts": pa.array([np.bincount(number, minlength=len(every)).astype(np.int32)], pa.list_(pa.int32()))}
        yield pa.RecordBatch.from_arrays([own.get(f.name, pa.nulls(1, f.type)) for f in out.schema], names)


def _runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of several runs, one after the other."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


def _rated(texts: pa.Table, pairs: pa.Table) -> pa.Table:
    """Links of each text of a block by the corpus-wide counts of their pairs."""
    order = np.argsort(pairs["number"].to_numpy())
    count, best = pairs["count"].to_numpy()[order], pairs["best"].to_numpy()[order]
    n_best, total = [], []
    for number, times in zip(texts["pairs"].to_pylist(), texts["times"].to_pylist()):
        number, times = np.cumsum(_unpacked(number)), _unpacked(times)
        n_best.append(int(times[best[number]].sum()))
        total.append(int((count[number] * times).sum()))
    return texts.drop_columns(["pairs", "times", "block"]).append_column("n_best", pa.array(n_best, pa.int64())) \
        .append_column("count_sum", pa.array(total, pa.int64()))


def align_tokens(docs: DataFrame, byte_level: str, pieces: bytes, id_col: str = "doc_id",
                 text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Align the tokens of all texts; returns (texts, pairs).

    ``texts`` has one row per row of ``docs``: the id, the numbers of tokens of both
    sides (n_a, n_b), of groups and of links, n_best (links whose pair no other
    pair of the same A id exceeds in texts), count_sum (over all links, the
    texts that hold their pair) and groups_sha256, the digest of all groups as
    ``a1,a2|b1;a3|b2,b3``.  A null or empty text, or one whose bytes a tokenizer
    does not keep, has zeros and an empty digest.  Rows that repeat an id count
    as texts of their own.  Other columns are ignored.

    ``pairs`` has id_a, id_b, count (texts that hold them linked) and best.

    ``byte_level`` is the content of a byte-level tokenizer file, ``pieces`` that of a sentencepiece model.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    folder = run_folder(docs.sparkSession, "token-alignment")
    texts = materialize(rows.mapInArrow(_aligner(byte_level, pieces), f"id {kind}, {_TEXTS}, {_BLOCKS}"),
                        f"{folder}/texts").where("pair is null").drop("pair", "texts")
    pairs = (docs.sparkSession.read.parquet(f"{folder}/texts").where("pair is not null")
             .select("block", F.posexplode(F.arrays_zip("pair", "texts")).alias("number", "p"))
             .select("block", "number", "p.pair", "p.texts"))
    id_a = F.shiftright("pair", 32)
    counts = materialize(pairs.groupBy("pair").agg(F.sum("texts").alias("count")).withColumn(
        "best", F.col("count") == F.max("count").over(Window.partitionBy(id_a))), f"{folder}/pairs")
    rated = texts.where("n_links > 0").groupBy("block").cogroup(
        pairs.join(counts, "pair").select("block", "number", "count", "best").groupBy("block")).applyInArrow(
        _rated, f"id {kind}, {_TEXTS.replace(', pairs binary, times binary', '')}, n_best long, count_sum long")
    none = F.lit(0).cast("long")
    rated = rated.unionByName(texts.where("n_links = 0").drop("pairs", "times", "block").withColumns(
        {"n_best": none, "count_sum": none}))
    return rated.withColumnRenamed("id", id_col), counts.select(
        id_a.alias("id_a"), F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)).alias("id_b"), "count", "best")
