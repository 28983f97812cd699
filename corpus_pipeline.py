"""From raw documents to packed training sequences, one stored stage after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank.llm import linededup, packing, quality, repeats, similarity
from viewrank.llm.tokenfiles import shared_path
from viewrank.llm.wordtable import default_tokenizer

SEQUENCE_TOKENS = 2048
END_ID = 0

# Documents are near copies if they share this percentage of their runs of so many words.
SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80

# Bytes that a batch on its way to a Python task may hold, however long its texts are.
BATCH_BYTES = 1 << 20


def _bound_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def _as_documents(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` in their order, with the number of characters brought up to date."""
    length = F.length("text").cast("long").alias("n_chars")
    return changed.select(*[length if c == "n_chars" else F.col(c) for c in docs.columns])


def drop_repetitive(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are too short or repeat themselves too much."""
    _bound_batches(spark)
    kept = quality.repetition_measures(docs.withColumn("__copy", F.col("text")), text="__copy", keep=docs.columns)
    return kept.where("kept").select(*docs.columns)


def drop_site_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the lines that a site repeats on many pages."""
    return _as_documents(linededup.drop_boilerplate_lines(spark, docs), docs)


def drop_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of similar ones, the one with the smallest doc_id."""
    _bound_batches(spark)
    groups = similarity.similar_documents(spark, docs, size=SHINGLE_WORDS, percent=SIMILAR_PERCENT)
    return docs.join(groups.where("component_id = doc_id").select("doc_id").distinct(), "doc_id", "left_semi").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop long passages that occur more than once in what is left."""
    _bound_batches(spark)
    return _as_documents(repeats.remove_repeats(docs), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the documents and pack them into sequences."""
    _bound_batches(spark)
    pieces = packing.token_pieces(docs, default_tokenizer("word_bpe_49k.json"), END_ID, SEQUENCE_TOKENS)
    return packing.pack(spark, pieces, SEQUENCE_TOKENS)


STAGES = [
    ("quality rules", drop_repetitive),
    ("line dedup", drop_site_lines),
    ("similar documents", drop_similar),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage is written before the next reads it."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES[:-1]:
        path = shared_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, tables_dir)
