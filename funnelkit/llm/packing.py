"""Packing documents into training sequences under several limits at once.

Each sequence may hold so many tokens, so many segments and so many tokens that bear
loss. Segments are placed by the dot-product heuristic for vector bin packing: the next
segment is the one that fits and whose demands, weighted by how scarce each resource is
among the waiting segments, agree best with what the open sequence has left.

Each task packs the documents of its own partition in bounded pools, so nothing is
shuffled. At most one sequence of a task is left partly filled for lack of segments.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.llm.tokens import word_tokenizer

#: Tokens that wait in a task before they are packed; bounds its memory.
POOL_TOKENS = 4_000_000


@dataclass(frozen=True)
class Limits:
    """What a sequence may hold."""

    tokens: int = 4096
    segments: int = 256
    loss_tokens: int = 4096

    def vector(self) -> np.ndarray:
        return np.array([self.tokens, self.segments, self.loss_tokens], dtype=np.float64)


def fill_sequences(demands: np.ndarray, limits: Limits) -> list[list[int]]:
    """Place segments (rows of tokens, 1, loss tokens) into sequences; returns their rows.

    Every segment must fit into an empty sequence. Equal demands are taken in row order.
    """
    full = limits.vector()
    kinds, kind_of = np.unique(demands, axis=0, return_inverse=True)
    waiting = [[] for _ in kinds]
    for row in range(len(demands) - 1, -1, -1):
        waiting[kind_of.reshape(-1)[row]].append(row)
    left = np.array([len(w) for w in waiting])
    share = kinds / full
    scarcity = demands.sum(axis=0) / full
    scarcity = scarcity / scarcity.max() if len(demands) else scarcity
    value = share * scarcity
    sequences = []
    while left.any():
        room, sequence = full.copy(), []
        while (fits := np.flatnonzero((left > 0) & (kinds <= room).all(axis=1))).size:
            best = fits[np.argmax(value[fits] @ (room / full))]
            sequence.append(waiting[best].pop())
            left[best] -= 1
            room -= kinds[best]
        sequences.append(sequence)
    return sequences


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, limits: Limits = Limits(),
                   prompt: str | None = None, with_ids: bool = True) -> DataFrame:
    """Tokenize, cut and pack ``docs``; one row per piece of a document.

    A document's ids are those of its text and then ``end_id``; null and empty texts give
    ``end_id`` alone. Documents longer than a sequence are cut into full sequences and a
    rest. ``prompt`` names a column whose text stands before the document's text and
    bears no loss. Returns doc_id, start (ids of the document before the piece), length,
    ids_crc32 (of the ids as little-endian 32-bit integers), doc_tokens, loss_tokens,
    sequence_id, offset (of the piece in its sequence) and, if asked for, ids. Rows with
    repeated or null doc_id are packed like any other; further columns are ignored.

    sequence_id tells the task and its sequence. A task that runs again gives the same
    result if its input comes in the same order, as from files.
    """
    lead = F.lit("") if prompt is None else F.coalesce(docs[f"`{prompt}`"], F.lit(""))
    rows = docs.select("doc_id", lead.cast("binary").alias("prompt"),
                       F.coalesce(docs["text"], F.lit("")).cast("binary").alias("text"))
    schema = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, loss_tokens long, "
              "sequence_id long, offset long" + ", ids array<int>" * with_ids)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = word_tokenizer(tokenizer), _Packer(limits, TaskContext.get().partitionId(), with_ids)
        for batch in batches:
            for doc_id, before, text in zip(batch["doc_id"].to_pylist(), batch["prompt"], batch["text"]):
                head = encoder.encode(before.as_py())
                packer.add(doc_id, np.concatenate([head, encoder.encode(text.as_py()), [np.uint32(end_id)]]), len(head))
                if packer.tokens >= POOL_TOKENS:
                    yield from packer.flush(keep_open=True)
        yield from packer.flush(keep_open=False)

    return rows.mapInArrow(pack, schema)


class _Packer:
    """The waiting pieces of one task and the number of its next sequence."""

    def __init__(self, limits: Limits, partition: int, with_ids: bool):
        self.limits, self.with_ids = limits, with_ids
        self.next_sequence = partition << 33
        self.pieces: list[tuple] = []
        self.tokens = 0

    def add(self, doc_id: int | None, ids: np.ndarray, free: int) -> None:
        """``free``: how many of the first ids bear no loss."""
        most = min(self.limits.tokens, self.limits.loss_tokens)
        for start in range(0, len(ids), most):
            part = ids[start:start + most].astype("<u4")
            loss = len(part) - min(max(free - start, 0), len(part))
            self.pieces.append((doc_id, start, len(part), zlib.crc32(part.tobytes()), len(ids), loss, part if self.with_ids else None))
        self.tokens += len(ids)

    def flush(self, keep_open: bool) -> Iterator[pa.RecordBatch]:
        """Pack what waits. The emptiest sequence may wait for more pieces."""
        demands = np.array([(p[2], 1, p[5]) for p in self.pieces], dtype=np.float64).reshape(-1, 3)
        sequences = fill_sequences(demands, self.limits)
        pieces, self.pieces, self.tokens = self.pieces, [], 0
        if keep_open and len(sequences) > 1:
            emptiest = min(range(len(sequences)), key=lambda i: demands[sequences[i], 0].sum())
            self.pieces = [pieces[i] for i in sequences.pop(emptiest)]
            self.tokens = sum(p[2] for p in self.pieces)
        rows = []
        for sequence in sequences:
            offset = 0
            for i in sequence:
                rows.append((*pieces[i][:6], self.next_sequence, offset, pieces[i][6]))
                offset += pieces[i][2]
            self.next_sequence += 1
        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "loss_tokens", "sequence_id", "offset"]
        for at in range(0, len(rows), 2000):
            some = list(zip(*rows[at:at + 2000]))
            columns = [pa.array(c, pa.int64()) for c in some[:8]]
            if self.with_ids:
                columns.append(pa.array([p.astype(np.int32) for p in some[8]], pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(columns, names + ["ids"] * self.with_ids)
