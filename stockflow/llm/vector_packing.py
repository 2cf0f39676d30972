"""Packing of training examples into sequences under several limits at once.

An example is a vector: its tokens, one segment, and its tokens that bear loss
(those of the answer, not of the prompt).  A sequence has a limit for each.
Every partition packs its own examples.  A sequence is opened with all its
room, and the dot product of what is left of the limits with each waiting piece
chooses the next one, so that the scarcest limit counts most.  When no whole
piece fits, one is cut to fill the rest.

A sequence that cannot be filled, at the end of a partition or at the segment
limit, is cut at powers of two, which need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.tokens import WordEncoder
from stockflow.llm.words import portions, spare_memory
from stockflow.session import small_batches

#: Pieces that wait for a place at a time.
WAITING = 2048
#: Texts whose new words are encoded together.
PART_BYTES = 5_000_000
END = 1


#: example, start, length, loss-bearing tokens; all in tokens of the example
Piece = tuple[int, int, int, int]


class Packer:
    """Places pieces; ``add`` and ``finish`` yield closed sequences as lists of pieces."""

    def __init__(self, tokens: int, segments: int, loss: int) -> None:
        self.limits = np.array([tokens, segments, loss], dtype=np.float64)
        self.waiting: list[Piece] = []

    def add(self, example: int, tokens: int, prompt: int) -> Iterator[list[Piece]]:
        """An example whose first ``prompt`` tokens bear no loss."""
        size, start = int(min(self.limits[0], self.limits[2])), 0
        while tokens - start > 0:
            length = min(size, tokens - start)
            self.waiting.append((example, start, length, max(0, start + length - max(prompt, start))))
            start += length
        while len(self.waiting) >= 2 * WAITING:
            yield from self._pack(WAITING)

    def finish(self) -> Iterator[list[Piece]]:
        yield from self._pack(0)

    @staticmethod
    def _cut(piece: Piece, length: int) -> tuple[Piece, Piece]:
        example, start, every, loss = piece
        before = min(length, every - loss)  # loss-bearing tokens come last
        return (example, start, length, length - before), \
            (example, start + length, every - length, loss - length + before)

    def _pack(self, leave: int) -> Iterator[list[Piece]]:
        """Fill sequences until ``leave`` pieces wait."""
        pieces = self.waiting
        # A row for each limit: whole rows are compared faster than many short ones.
        sizes = np.array([(p[2], 1, p[3]) for p in pieces], dtype=np.float64).reshape(-1, 3).T.copy()
        free = np.ones(len(pieces), dtype=bool)
        left = len(pieces)
        while left > leave:
            room, chosen = self.limits.copy(), []
            while left and room[0] > 0 and room[1] > 0:
                fits = free & (sizes[0] <= room[0]) & (sizes[1] <= room[1]) & (sizes[2] <= room[2])
                if fits.any():
                    worth = (room / self.limits**2) @ sizes
                    at = int(np.where(fits, worth, -1).argmax())
                    chosen.append(pieces[at])
                    free[at] = False
                    left -= 1
                    room -= sizes[:, at]
                    continue
                at = int(np.where(free, sizes[0], -1).argmax())
                prompt = pieces[at][2] - pieces[at][3]
                length = int(min(room[0], prompt + room[2], pieces[at][2] - 1))
                if length <= 0:
                    break
                first, pieces[at] = self._cut(pieces[at], length)
                sizes[:, at] = pieces[at][2], 1, pieces[at][3]
                chosen.append(first)
                room -= (first[2], 1, first[3])
            yield from [chosen] if room[0] == 0 else self._at_powers(chosen)
        self.waiting = [p for p, f in zip(pieces, free) if f]

    def _at_powers(self, chosen: list[Piece]) -> Iterator[list[Piece]]:
        total, queue = sum(p[2] for p in chosen), chosen[::-1]
        while total:
            goal = room = 1 << (total.bit_length() - 1)
            part = []
            while room:
                piece = queue.pop()
                if piece[2] > room:
                    piece, rest = self._cut(piece, room)
                    queue.append(rest)
                part.append(piece)
                room -= piece[2]
            yield part
            total -= goal


def pack(docs: DataFrame, content: str, id_col: str = "doc_id", text_col: str = "text",
         prompt_col: str | None = None, tokens: int = 2048, segments: int = 64,
         loss_tokens: int | None = None) -> DataFrame:
    """Pieces of tokenized examples with their places in sequences.

    ``content`` is that of a tokenizer file.  An example is its prompt, if any,
    its text and an end token; a null prompt or text is empty, so every row has
    one token at least.  Rows that repeat are examples of their own, and other
    columns are ignored.

    Returns a row for each piece: the id, ``start`` and ``length`` in the
    example, ``ids`` as little-endian unsigned 32-bit binary, ``loss_length``
    (its last tokens, which bear loss), ``doc_tokens`` of the whole example,
    ``sequence_id`` and ``offset`` there.  Sequences hold at most ``tokens``
    tokens, ``segments`` pieces and ``loss_tokens`` loss-bearing tokens.
    """
    small_batches(docs.sparkSession)
    key = docs.select(F.col(id_col).alias("id"))
    prompt = F.col(prompt_col) if prompt_col else F.lit(None).cast("string")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), prompt.alias("prompt"))
    kind = key.schema["id"].dataType.simpleString()
    loss_tokens = loss_tokens or tokens

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = WordEncoder(content), Packer(tokens, segments, loss_tokens)
        held: dict[int, list] = {}  # example: id, ids, tokens that have no place yet
        end = np.array([END], dtype="<u4").tobytes()
        number, sequence = 0, TaskContext.get().partitionId() << 33

        def placed(sequences: Iterator[list[Piece]]) -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            out = []
            for pieces in sequences:
                offset = 0
                for example, start, length, loss in pieces:
                    own = held[example]
                    out.append((own[0], start, length, own[1][4 * start:4 * (start + length)], loss,
                                len(own[1]) // 4, sequence, offset))
                    offset += length
                    own[2] -= length
                    if not own[2]:
                        del held[example]
                sequence += 1
            if out:
                ids, *columns = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, id_type), *map(pa.array, columns)],
                    ["id", "start", "length", "ids", "loss_length", "doc_tokens", "sequence_id", "offset"])

        id_type = pa.int64()
        for batch in batches:
            id_type, at = batch.column("id").type, 0
            for part in portions(batch.column("text"), PART_BYTES):
                part, at = batch.slice(at, len(part)), at + len(part)
                texts = encoder.encode(part.column("text").to_pylist())
                prompts = encoder.encode(part.column("prompt").to_pylist()) if prompt_col else [b""] * len(part)
                for own, before, ids in zip(part.column("id").to_pylist(), prompts, texts):
                    whole = before + ids + end
                    held[number] = [own, whole, len(whole) // 4]
                    yield from placed(packer.add(number, len(whole) // 4, len(before) // 4))
                    number += 1
        del encoder  # the worker process goes on to other tasks
        yield from placed(packer.finish())
        spare_memory()

    return rows.mapInArrow(run, f"id {kind}, start long, length long, ids binary, loss_length long, "
                                "doc_tokens long, sequence_id long, offset long").withColumnRenamed("id", id_col)
