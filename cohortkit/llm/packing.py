"""Pack examples into training sequences by vector bin packing.

A sequence has three limits at once: tokens, segments (pieces of examples) and
tokens that bear loss.  What is left of each limit is a vector, and so is what
each waiting piece needs; the piece that fits and has the largest dot product
with the room left goes in next.  When none fits, the best piece is cut to
fill the gap, so only the last sequence of a task is padded.

Each task packs the documents of its own partition, holding a bounded number
of waiting pieces, and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cohortkit.llm.tokens import WordEncoder

# Pieces that wait in a task before a sequence is closed.
WAITING = 1024
_TEXT_BYTES = 2 << 20


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 2048
    segments: int = 512
    loss_tokens: int = 2048


class Piece:
    """A run of one example's ids, with a running count of loss-bearing
    tokens, or none when every token bears loss."""

    __slots__ = ("key", "start", "ids", "loss", "whole")

    def __init__(self, key: tuple, start: int, ids: np.ndarray, loss: np.ndarray | None, whole: int) -> None:
        self.key, self.start, self.ids, self.loss, self.whole = key, start, ids, loss, whole

    def loss_tokens(self) -> int:
        return len(self.ids) if self.loss is None else int(self.loss[-1] - self.loss[0])

    def fitting(self, tokens: int, loss_tokens: int) -> int:
        """The most leading tokens that keep within both limits."""
        if self.loss is None:
            return min(len(self.ids), tokens, loss_tokens)
        return min(len(self.ids), tokens, int(np.searchsorted(self.loss, self.loss[0] + loss_tokens, "right")) - 1)

    def cut(self, n: int) -> tuple[Piece, Piece]:
        """The first n tokens, and the rest."""
        loss = self.loss
        return (
            Piece(self.key, self.start, self.ids[:n], loss if loss is None else loss[: n + 1], self.whole),
            Piece(self.key, self.start + n, self.ids[n:], loss if loss is None else loss[n:], self.whole),
        )


class Packer:
    """Closes sequences one at a time from a bounded pool of pieces."""

    def __init__(self, limits: Limits) -> None:
        self.limits = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
        self.pool: list[Piece] = []
        self.needs = np.empty((2 * WAITING, 3))

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        tokens, _, loss = self.limits.astype(int)
        while piece.fitting(tokens, loss) < len(piece.ids) or len(piece.ids) == tokens:
            head, piece = piece.cut(piece.fitting(tokens, loss))
            yield [head]
            if not len(piece.ids):
                return
        self._wait(piece)
        if len(self.pool) >= WAITING:
            yield self.sequence()

    def _wait(self, piece: Piece) -> None:
        self.needs[len(self.pool)] = len(piece.ids), 1, piece.loss_tokens()
        self.pool.append(piece)

    def _take(self, i: int) -> Piece:
        piece, last = self.pool[i], self.pool.pop()
        if i < len(self.pool):
            self.pool[i] = last
            self.needs[i] = self.needs[len(self.pool)]
        return piece

    def sequence(self) -> list[Piece]:
        room, out = self.limits.copy(), []
        while self.pool and room[0] >= 1 and room[1] >= 1:
            needs = self.needs[: len(self.pool)]
            gain = needs @ (room / self.limits**2)
            fits = (needs <= room).all(1)
            if fits.any():
                piece = self._take(int(np.where(fits, gain, -1).argmax()))
            else:
                i = int(gain.argmax())
                n = self.pool[i].fitting(int(room[0]), int(room[2]))
                if n < 1:
                    break
                piece, rest = self._take(i).cut(n)
                self._wait(rest)
            room -= len(piece.ids), 1, piece.loss_tokens()
            out.append(piece)
        return out

    def rest(self) -> Iterator[list[Piece]]:
        while self.pool:
            yield self.sequence()


def packed(
    examples: DataFrame,
    tokenizer: str,
    keys: list[str],
    text: str = "text",
    prompt: str | None = None,
    end_id: int = 1,
    limits: Limits = Limits(),
) -> DataFrame:
    """One row per piece: the ``keys`` columns, ``start`` and ``length`` (in
    tokens of the example), ``token_ids`` (BINARY, little-endian unsigned 32
    bits each), ``example_tokens``, ``loss_tokens``, ``sequence_id`` and
    ``offset`` in the sequence.

    An example is the ids of ``prompt``, if named, which bear no loss, then
    those of ``text``, then ``end_id``.  Null texts are empty, so every example
    has a token.  ``sequence_id`` is unique over all tasks.
    """
    fields = [T.StructField(k, examples.schema[k].dataType) for k in keys]
    longs = ["start", "length", "example_tokens", "loss_tokens", "sequence_id", "offset"]
    schema = T.StructType(
        [*fields, T.StructField("token_ids", T.BinaryType()), *[T.StructField(c, T.LongType()) for c in longs]]
    )
    texts = [*([prompt] if prompt else []), text]
    end = np.array([end_id], "<u4")

    def pieces(batch: pa.RecordBatch, encoder: WordEncoder) -> Iterator[Piece]:
        width = len(texts)
        columns = [c.fill_null("") for c in batch.columns[:width]]
        size = sum(c.nbytes for c in columns) // max(1, len(batch)) + 1
        step = max(1, _TEXT_BYTES // size)
        for i in range(0, len(batch), step):
            part = [encoder.encode(c.slice(i, step).to_pylist()) for c in columns]
            named = zip(*[c.slice(i, step).to_pylist() for c in batch.columns[width:]]) if keys else iter(tuple, 0)
            for key, *ids in zip(named, *part):
                all_ids = np.concatenate([np.frombuffer(b"".join(ids), "<u4"), end])
                loss = None
                if width > 1:
                    loss = np.maximum(0, np.arange(len(all_ids) + 1) - len(ids[0]) // 4)
                yield Piece(key, 0, all_ids, loss, len(all_ids))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = WordEncoder(tokenizer), Packer(limits)
        sequence = TaskContext.get().partitionId() << 32
        arrow = None

        def sequences() -> Iterator[list[Piece]]:
            nonlocal arrow
            for batch in batches:
                arrow = arrow or [f.type for f in list(batch.schema)[len(texts) :]]
                for piece in pieces(batch, encoder):
                    yield from packer.add(piece)
            yield from packer.rest()

        rows: list[tuple] = []
        for group in sequences():
            offset = 0
            for p in group:
                n = len(p.ids)
                rows.append((*p.key, p.ids.tobytes(), p.start, n, p.whole, p.loss_tokens(), sequence, offset))
                offset += n
            sequence += 1
            if len(rows) >= 2000:
                yield _batch(rows, arrow, schema)
                rows = []
        if rows:
            yield _batch(rows, arrow, schema)

    return examples.select(*texts, *keys).mapInArrow(pack, schema)


def _batch(rows: list[tuple], keys: list[pa.DataType], schema: T.StructType) -> pa.RecordBatch:
    types = [*keys, pa.binary(), *[pa.int64()] * 6]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=schema.names)
