"""The corpus operators as queries over the stored tables of a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank.llm import languagemodel, linededup, packing, quality, repeats, similarity, tokenfiles, topk, toxicity, warc
from viewrank.llm.bytepairs import round_trip_digests
from viewrank.llm.wordtable import default_tokenizer

SEQUENCE_TOKENS = 2048


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _held_out(folds: int, fold: int) -> Column:
    """Documents set aside from learning, by a checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def repetition_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of repetition for every document, and whether to keep it."""
    return quality.repetition_measures(_table(spark, tables_dir, "documents"), keep=["doc_id"])


def site_line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that its site repeats on many pages."""
    return linededup.drop_boilerplate_lines(spark, _table(spark, tables_dir, "documents"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log10 probability of every document under a model of six sevenths of them."""
    return languagemodel.language_model_scores(_table(spark, tables_dir, "documents"), _held_out(7, 2))


def token_file_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to a token file and return what its pages hold for each of them."""
    path = tokenfiles.shared_path(spark, "tokens")
    tokenfiles.write_token_files(_table(spark, tables_dir, "documents"), path, default_tokenizer("word_bpe_49k.json"), 1)
    return tokenfiles.token_file_digests(spark, path)


def byte_pair_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return round_trip_digests(_table(spark, tables_dir, "documents"), default_tokenizer("byte_bpe_50k.json"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document stands in training sequences of 2048 tokens."""
    pieces = packing.token_pieces(_table(spark, tables_dir, "documents"), default_tokenizer("word_bpe_49k.json"), 0, SEQUENCE_TOKENS)
    return packing.pack(spark, pieces, SEQUENCE_TOKENS)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of similar documents that each document belongs to."""
    return similarity.similar_documents(spark, _table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten vectors with the highest inner product for every hundredth vector."""
    return topk.top_k(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from three quarters of the labels."""
    documents, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    return toxicity.toxicity_scores(documents, labels, _held_out(4, 2))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is repeated elsewhere, and a digest of what remains."""
    return repeats.remove_repeats(_table(spark, tables_dir, "documents")).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def web_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC archives and return what the archives say about each of them."""
    path = tokenfiles.shared_path(spark, "archives")
    warc.write_archives(warc.page_chunks(_table(spark, tables_dir, "pages")), path)

    def page(urn: str) -> Column:
        return F.regexp_extract(urn, f"^{warc.URN}(-?[0-9]+)$", 1).try_cast("long")

    return warc.read_archives(spark, path, payloads=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )
