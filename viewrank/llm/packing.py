"""Packing token pieces into as few fixed-length sequences as possible.

Every partition fills bins by best fit and passes on only those that still
have room. Groups of partitions then merge: their underfull bins are items
for the next round, which packs them by best fit again.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank.llm.textarrays import chunks
from viewrank.llm.tokenfiles import shared_path
from viewrank.llm.wordtable import token_ids

# A bin with at most this share of its room left is done.
DONE = 1 / 256
# Bins that a task packs together.
TASK_BINS = 50_000

PIECE = "struct<doc_id:long,piece:int,start:long,length:long,ids_crc32:long,offset:long>"


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Encode each text, append ``end_id``, and cut only what is longer than ``capacity``.

    One row per piece: doc_id, piece (from 0), start (ids of the document
    before it), length, and the CRC-32 of its ids as 32-bit integers. A null or
    empty text gives one piece that holds the end id alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches, "text"):
            ids, lengths = token_ids(tokenizer, texts, end_id)
            n_pieces = -(-lengths // capacity)
            owner = np.repeat(np.arange(len(texts)), n_pieces)
            piece = np.arange(len(owner)) - np.repeat(np.cumsum(n_pieces) - n_pieces, n_pieces)
            start = piece * capacity
            length = np.minimum(lengths[owner] - start, capacity)
            data, begin = memoryview(ids.astype("<u4").tobytes()), (np.cumsum(lengths) - lengths)[owner] + start
            crc = [zlib.crc32(data[4 * a : 4 * (a + n)]) for a, n in zip(begin.tolist(), length.tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owner)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(crc, pa.int64())],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each item: the largest items first, each into the fullest bin that has room.

    Bins with the same room left are interchangeable, so they are kept in one
    stack for each amount of room, and a bit mask of the amounts in use finds
    the smallest that is large enough.
    """
    out = np.zeros(len(sizes), np.int64)
    stacks: list[list[int]] = [[] for _ in range(capacity + 1)]
    in_use, opened = 0, 0
    order = np.argsort(-sizes, kind="stable")
    for i, size in zip(order.tolist(), sizes[order].tolist()):
        enough = in_use >> size
        if enough:
            room = size + (enough & -enough).bit_length() - 1
            chosen = stacks[room].pop()
            if not stacks[room]:
                in_use ^= 1 << room
        else:
            room, chosen, opened = capacity, opened, opened + 1
        out[i] = chosen
        room -= size
        stacks[room].append(chosen)
        in_use |= 1 << room
    return out


def _merge(table: pa.Table, capacity: int) -> pa.RecordBatch:
    """Pack bins (rows with a size and their members) into fewer bins."""
    sizes = table.column("size").to_numpy()
    target = best_fit(sizes, capacity)
    order = np.argsort(target, kind="stable")
    members = pa.concat_arrays(table.column("members").chunks).take(pa.array(order))
    counts = np.bincount(target[order], weights=np.diff(members.offsets.to_numpy())).astype(np.int64)
    bounds = np.append(0, np.cumsum(counts))
    pieces = members.flatten()
    lengths = pieces.field("length").to_numpy()
    before = np.cumsum(lengths) - lengths
    fields = [*pieces.flatten()[:-1], pa.array(before - np.repeat(before[bounds[:-1]], counts))]
    placed = pa.StructArray.from_arrays(fields, fields=list(pieces.type))
    return pa.RecordBatch.from_arrays(
        [pa.array(np.bincount(target, weights=sizes).astype(np.int64)), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), placed)],
        names=["size", "members"],
    )


def pack(spark: SparkSession, pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign every piece to a sequence of at most ``capacity`` tokens.

    Returns the columns of ``pieces`` with sequence_id (unique, without
    meaning) and offset, the piece's place in its sequence. Sequences have no
    gaps, and no piece is cut here. An empty table gives no rows; repeated rows
    are pieces of their own. Each round is written to the shared folder, so
    a lost executor costs no earlier round.
    """
    schema = f"size long, members array<{PIECE}>"

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= TASK_BINS:
                yield _merge(pa.Table.from_batches(held), capacity)
                held = []
        if held:
            yield _merge(pa.Table.from_batches(held), capacity)

    member = F.struct("doc_id", "piece", "start", "length", "ids_crc32", F.lit(0).cast("long").alias("offset"))
    bins = pieces.select(F.col("length").alias("size"), F.array(member).alias("members"))
    done: list[DataFrame] = []
    before = None
    while True:
        path = shared_path(spark, "bins")
        bins.mapInArrow(packed, schema).write.parquet(path)
        stored = spark.read.schema(schema).parquet(path)
        full = F.col("size") >= capacity - int(capacity * DONE)
        left = stored.where(~full).count()
        # Merging ends once one task has seen all that is left, or merging no longer helps.
        if left == 0 or before is not None and (before <= TASK_BINS or left > 0.9 * before):
            done.append(stored)
            break
        done.append(stored.where(full))
        bins, before = stored.where(~full).repartition(-(-left // TASK_BINS)), left

    sequences = done[0]
    for more in done[1:]:
        sequences = sequences.unionAll(more)
    numbered = sequences.select(F.monotonically_increasing_id().alias("sequence_id"), "members")
    return numbered.select("sequence_id", F.explode("members").alias("member")).select("member.*", "sequence_id")
