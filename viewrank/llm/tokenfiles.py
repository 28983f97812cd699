"""Token files: the ids of a corpus in document order, packed with Simple-8b.

A token file is a Parquet folder. Each row is a page: the ids of some whole
documents, next to the documents' keys and numbers of ids. Pages are ordered
by ``part`` and ``page``, which follows ascending document keys.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewrank.llm import simple8b
from viewrank.llm.textarrays import chunks
from viewrank.llm.wordtable import token_ids
from viewrank.session import checkpoint_dir

PAGE = "part int, page int, doc_ids array<long>, lengths array<long>, n_ids long, words binary, blocks binary"


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every text, append ``end_id``, and write the ids in ascending ``doc_id`` order.

    ``tokenizer`` is a file of the tokenizers library whose tokenizer drops
    white space. A null or empty text has the end id alone, an empty table
    gives a folder without pages, a null doc_id comes first, and documents
    that share a doc_id stand in the order of their texts. Only doc_id and text
    are read, so other columns don't matter.
    """

    def pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for page, (batch, texts) in enumerate(chunks(batches, "text")):
            ids, lengths = token_ids(tokenizer, texts, end_id)
            words, blocks = simple8b.encode(ids)
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()),
                "page": pa.array([page], pa.int32()),
                "doc_ids": pa.ListArray.from_arrays([0, len(texts)], batch.column(0)),
                "lengths": pa.ListArray.from_arrays([0, len(texts)], pa.array(lengths)),
                "n_ids": [len(ids)],
                "words": [words.astype("<u8").tobytes()],
                "blocks": [blocks.astype("<u4").tobytes()],
            })

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(pages, PAGE).write.parquet(path)


def page_starts(pages: DataFrame) -> DataFrame:
    """Add ``page_start``, the number of ids on all earlier pages.

    Totals are summed within each part and then over the parts, so that the
    only ordered step over everything has one row for each part.
    """
    parts = pages.groupBy("part").agg(F.sum("n_ids").alias("part_ids"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("part_ids").over(earlier), F.lit(0)).alias("part_start"))
    within = Window.partitionBy("part").orderBy("page").rowsBetween(Window.unboundedPreceding, -1)
    places = pages.select("part", "page", F.coalesce(F.sum("n_ids").over(within), F.lit(0)).alias("page_start"))
    places = places.join(parts, "part").select("part", "page", (F.col("page_start") + F.col("part_start")).alias("page_start"))
    return pages.join(places, ["part", "page"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of a token file: doc_id, start, and its ids as an array.

    ``start`` is the number of ids of all documents before it.
    """

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, lengths, start, ids in _documents(batches):
            bounds = np.append(0, np.cumsum(lengths))
            yield pa.RecordBatch.from_arrays([keys, pa.array(start + bounds[:-1]), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.astype(np.int64)))], names=["doc_id", "start", "ids"])

    return page_starts(spark.read.parquet(path)).mapInArrow(unpacked, "doc_id long, start long, ids array<long>")


def token_file_digests(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a token file: doc_id, start, n_tokens and the CRC-32 of its ids as 32-bit integers."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, lengths, start, ids in _documents(batches):
            bounds = np.append(0, np.cumsum(lengths))
            data = memoryview(ids.astype("<u4").tobytes())
            crc = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
            yield pa.RecordBatch.from_arrays([keys, pa.array(start + bounds[:-1]), pa.array(lengths), pa.array(crc, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return page_starts(spark.read.parquet(path)).mapInArrow(digests, "doc_id long, start long, n_tokens long, ids_crc32 long")


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, int, np.ndarray]]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i] for name in ("doc_ids", "lengths", "page_start", "words")}
            ids = simple8b.decode(np.frombuffer(row["words"].as_buffer(), "<u8"))
            yield row["doc_ids"].values, row["lengths"].values.to_numpy(), row["page_start"].as_py(), ids


def shared_path(spark: SparkSession, name: str) -> str:
    """A new path in the shared folder for a table that a job writes and reads again."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
