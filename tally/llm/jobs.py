"""Corpus jobs over a table folder: each reads its tables, applies one operator and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tally.llm.archive import read_archives, write_archives
from tally.llm.decontaminate import benchmark_matches
from tally.llm.language_model import score_texts
from tally.llm.line_dedup import dedupe_lines
from tally.llm.near_documents import near_duplicate_documents
from tally.llm.neighbours import nearest_neighbours
from tally.llm.packing import pack_documents
from tally.llm.quality import score_quality
from tally.llm.ranked_search import rank_documents
from tally.llm.repeats import remove_repeats
from tally.llm.vector_codes import compress_vectors
from tally.llm.whole_packing import pack_whole_documents
from tally.session import new_run_dir


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near copies of every document."""
    return near_duplicate_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that another one, or an earlier line, already has."""
    return dedupe_lines(spark.read.parquet(f"{data_dir}/documents.parquet"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents hold."""
    return benchmark_matches(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document."""
    return score_quality(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pieces of the training sequences that hold all documents."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), path)


def whole_document_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every document lies when as few training sequences as possible hold them all uncut."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_whole_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), path)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as it comes back from the web archives that it was written to."""
    folder = new_run_dir(spark, "archives")
    directory = write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), folder)
    return read_archives(directory, folder).drop("payload", "url")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words each document keeps when passages that occur earlier are removed, and their checksum."""
    return remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet")).drop("kept")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under word counts and under word pairs."""
    return score_texts(spark.read.parquet(f"{data_dir}/documents.parquet"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty documents that match each benchmark item best."""
    return rank_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector as eight short codes, with what is lost."""
    return compress_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
