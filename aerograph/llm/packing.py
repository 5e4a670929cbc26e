"""Harmonic packing of documents into training sequences.

A piece of length l belongs to the class k = capacity // l: k pieces of that
class fill one sequence, whatever their order, so every worker fills its own
sequences without a word to the others.  Documents may be cut, and are cut so
that each piece nearly reaches its class's share of a sequence.  What is left in
a worker's open sequences is cut to fill sequences exactly.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerograph.llm.token_ids import END_OF_TEXT, default_tokenizer, encoder

CAPACITY = 2048
# The share of a sequence that the pieces of one class may leave empty.
MAX_SLACK = 0.02
ID_BYTES = 4

# Documents encoded at a time; bounds memory, not results.
BATCH_TEXTS = 1000


def cut_lengths(length: int, capacity: int = CAPACITY) -> list[int]:
    """Piece lengths, in order, whose classes leave at most ``MAX_SLACK`` of a sequence empty."""
    pieces = [capacity] * (length // capacity)
    rest = length % capacity
    while rest:
        fit = capacity // rest
        part = rest if capacity - fit * rest <= MAX_SLACK * capacity else capacity // (fit + 1)
        pieces.append(part)
        rest -= part
    return pieces


class Packer:
    """One worker's sequences.  A piece is (key, start, ids, document's number of ids)."""

    def __init__(self, first_id: int, capacity: int = CAPACITY):
        self.next_id, self.capacity = first_id, capacity
        self.open: dict[int, list[tuple]] = defaultdict(list)

    def _close(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for key, start, ids, total in pieces:
            yield key, start, ids, total, self.next_id, offset
            offset += len(ids) // ID_BYTES
        self.next_id += 1

    def add(self, key: object, ids: bytes) -> Iterator[tuple]:
        """Takes a document; gives the pieces of the sequences that it completes."""
        start, total = 0, len(ids) // ID_BYTES
        for length in cut_lengths(total, self.capacity):
            fit = self.capacity // length
            self.open[fit].append((key, start, ids[start * ID_BYTES : (start + length) * ID_BYTES], total))
            start += length
            if len(self.open[fit]) == fit:
                yield from self._close(self.open.pop(fit))

    def finish(self) -> Iterator[tuple]:
        """Packs what is left without padding: full sequences, then ever smaller powers of two."""
        left = [piece for fit in sorted(self.open) for piece in self.open[fit]]
        self.open.clear()
        remaining = sum(len(piece[2]) // ID_BYTES for piece in left)
        left.reverse()
        while remaining:
            room = size = self.capacity if remaining >= self.capacity else 1 << (remaining.bit_length() - 1)
            sequence = []
            while room:
                key, start, ids, total = left.pop()
                length = min(room, len(ids) // ID_BYTES)
                sequence.append((key, start, ids[: length * ID_BYTES], total))
                if rest := ids[length * ID_BYTES :]:
                    left.append((key, start + length, rest, total))
                room -= length
            yield from self._close(sequence)
            remaining -= size


def pack(
    docs: DataFrame, key: str = "doc_id", text: str = "text", capacity: int = CAPACITY, tokenizer: str | None = None
) -> DataFrame:
    """(key, start, ids, doc_tokens, sequence_id, offset) per piece of every row.

    A row's ids are those of its text and one end mark; a null text has the mark
    alone, and repeated keys are separate documents.  ``ids`` holds a piece's ids
    as little-endian 32-bit integers, ``start`` how many of the document come
    before it, ``offset`` where it starts in its sequence.  A sequence number
    holds the partition in its upper bits, so numbers are unique but not gapless.
    """
    chosen = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    end = END_OF_TEXT.to_bytes(ID_BYTES, "little")

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer or default_tokenizer()).encode
        packer = Packer(TaskContext.get().partitionId() << 40, capacity)
        id_type = None

        def rows(pieces: list[tuple]) -> pa.RecordBatch:
            columns = zip(*pieces)
            kinds = (id_type, pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
            names = ("key", "start", "ids", "doc_tokens", "sequence_id", "offset")
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

        for whole in batches:
            id_type = whole.schema.field(0).type
            for at in range(0, whole.num_rows, BATCH_TEXTS):
                keys, texts = whole.slice(at, BATCH_TEXTS).columns
                done = [piece for k, ids in zip(keys.to_pylist(), encode(texts)) for piece in packer.add(k, ids + end)]
                if done:
                    yield rows(done)
        if done := list(packer.finish()):
            yield rows(done)

    kind = chosen.schema["key"].dataType.simpleString()
    return chosen.mapInArrow(
        fill, f"key {kind}, start bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
    )


def packed_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its ids."""
    return pack(docs, tokenizer=tokenizer).select(
        F.col("key").alias("doc_id"),
        "start",
        (F.octet_length("ids") / ID_BYTES).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of ``CAPACITY`` ids."""
    return packed_documents(spark.read.parquet(f"{folder}/documents.parquet"))
