"""Packing documents into training sequences of a fixed number of tokens.

Only documents longer than a sequence are cut. Pieces are dealt evenly to
tasks, and each task packs its own as they come, by bounded-space best fit: a
fixed number of sequences stay open, a bitset keyed by free space finds the
one that the piece fills best, and when a new one is needed the fullest is
closed. What is still open at a task's end is packed once more, longest piece
first. A task holds no more than its open sequences. Each piece carries its
token ids, so the result holds the sequences themselves.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from wellflow.llm.rows import ROW_KEY, row_key
from wellflow.llm.word_bpe import word_encoder

SEQUENCE_TOKENS = 2048
OPEN_SEQUENCES = 512
#: Rows of an Arrow batch that leaves a task.
BATCH_ROWS = 2_000
#: The id that ends each document.
END = np.zeros(1, "<u4").tobytes()


def token_pieces(docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every document's ids and the end id, cut into pieces of at most ``size``.

    Columns: ``doc_id``, the row key, ``piece``, ``start``, ``length`` and
    ``ids`` (binary: unsigned little-endian 32-bit numbers). A null or empty
    text is the end id alone.
    """
    arrow = pa.list_(pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())]))

    @F.arrow_udf("array<struct<piece int, start long, length long, ids binary>>")
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = word_encoder(tokenizer_file)
        for texts in batches:
            out = []
            for t in texts:
                ids = encoder.encode(t.as_py()) + END
                parts = (ids[i:i + 4 * size] for i in range(0, len(ids), 4 * size))
                out.append([{"piece": i, "start": i * size, "length": len(p) // 4, "ids": p}
                            for i, p in enumerate(parts)])
            yield pa.array(out, arrow)

    return (docs.select("doc_id", *row_key(), F.explode(cut("text")).alias("p"))
            .select("doc_id", *ROW_KEY, "p.*"))


class OpenSequences:
    """Sequences that still have room, found by their free space through a bitset."""

    def __init__(self, size: int, most: int):
        self.size, self.most, self.count, self.bits = size, most, 0, 0
        self.by_space: dict[int, list[list[tuple]]] = defaultdict(list)

    def _take(self, space: int) -> list[tuple]:
        items = self.by_space[space].pop()
        if not self.by_space[space]:
            self.bits &= ~(1 << space)
        self.count -= 1
        return items

    def add(self, item: tuple, length: int) -> list[tuple] | None:
        """Packs an item into the sequence it fills best; returns a sequence's items if that closes one."""
        if length == self.size:
            return [item]
        closed, fits = None, self.bits >> length
        if fits:
            space = length + (fits & -fits).bit_length() - 1
            items = self._take(space)
        else:
            space, items = self.size, []
            if self.count >= self.most:
                closed = self._take((self.bits & -self.bits).bit_length() - 1)
        items.append(item)
        if space == length:
            return items
        self.by_space[space - length].append(items)
        self.bits |= 1 << (space - length)
        self.count += 1
        return closed

    def rest(self) -> list[list[tuple]]:
        """The items of each sequence still open."""
        return [items for _, lists in sorted(self.by_space.items()) for items in lists]


def packed_sequences(items: Iterable[tuple], length_at: int, size: int, most: int) -> Iterator[list[tuple]]:
    """Lists of items that share a sequence, as they close; ``length_at`` is the place of an item's length."""
    sequences = OpenSequences(size, most)
    for item in items:
        if closed := sequences.add(item, item[length_at]):
            yield closed
    last = sorted((i for items in sequences.rest() for i in items), key=lambda i: -i[length_at])
    sequences = OpenSequences(size, len(last) + 1)
    for item in last:
        if closed := sequences.add(item, item[length_at]):
            yield closed
    yield from sequences.rest()


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS, most: int = OPEN_SEQUENCES) -> DataFrame:
    """``pieces`` (from ``token_pieces``) with ``sequence_id`` and ``offset``, the piece's place in its sequence.

    Offsets have no gaps from 0. An empty table stays empty. Repeated rows are
    packed one by one.
    """
    columns = [f.name for f in pieces.schema]
    length_at = columns.index("length")
    schema = StructType([*pieces.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = count(TaskContext.get().partitionId() << 33)
        kinds: list[pa.Field] = []

        def rows() -> Iterator[tuple]:
            for batch in batches:
                kinds[:] = list(batch.schema)
                yield from zip(*(batch[c].to_pylist() for c in columns), strict=True)

        def placed() -> Iterator[tuple]:
            for items in packed_sequences(rows(), length_at, size, most):
                sequence, offset = next(number), 0
                for item in items:
                    yield (*item, sequence, offset)
                    offset += item[length_at]

        out = placed()
        while part := list(islice(out, BATCH_ROWS)):
            types = [*(f.type for f in kinds), pa.int64(), pa.int64()]
            arrays = [pa.array(values, kind) for values, kind in zip(zip(*part, strict=True), types, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, [*columns, "sequence_id", "offset"])

    deal = F.xxhash64(*ROW_KEY, "piece")
    return pieces.repartition(deal).sortWithinPartitions(deal).mapInArrow(run, schema)


def pack_documents(docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """The packed sequences, one row for each piece of a document in them.

    A sequence is the ``ids`` of the rows with its ``sequence_id``, in order of ``offset``.
    """
    return pack(token_pieces(docs, tokenizer_file, size), size).drop(*ROW_KEY)
