"""The operators applied to the standard tables, each with its production settings.

Every function takes the session and the folder that holds the tables.
Tokenizer files are read from ``tokenizer_dir``, by default the folder named
by the environment variable TOKENIZER_DIR; every executor must have it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellflow.llm import (
    byte_bpe,
    chat,
    kmeans_tree,
    lattice,
    lexicon_bpe,
    licenses,
    packing,
    pii,
    resampling,
    simhash,
    suffix_dedup,
    toxicity,
)
from wellflow.tables import read_table


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Path of a vocabulary file."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def speaker_rotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation, rendered once for each of its speakers."""
    return chat.rotate_speakers(read_table(spark, data_dir, "conversations"))


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of 0.95 or more."""
    return lattice.near_vectors(read_table(spark, data_dir, "embeddings"), 0.95)


def near_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and the groups within 4 bits of each other."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=4, max_bits=4)
    return found.select("doc_id", "fingerprint", "component_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes that occur more than once."""
    return suffix_dedup.repeat_digests(read_table(spark, data_dir, "documents"), 200)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each document lies in training sequences of 2048 tokens, with a digest of the ids there."""
    packed = packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json", tokenizer_dir), 2048)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of every document and their families."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return kmeans_tree.nearest(read_table(spark, data_dir, "embeddings"), "vec_id % 100 = 0", 10)


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    return byte_bpe.round_trip_digests(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, by a model trained on two thirds of the labelled ones."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    return toxicity.score_documents(docs, labels, 0.7).select("doc_id", "held_out", "score", "predicted", "passages")


def toxic_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The passages behind each toxic score with their text, so that reviewers can judge the filter."""
    return toxicity.toxic_passages(*(read_table(spark, data_dir, t) for t in ("documents", "labels")), 0.7)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of personal data in every document."""
    return pii.span_digests(read_table(spark, data_dir, "documents"))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much every document reads like the benchmark texts, and the rank of the twentieth part that is drawn."""
    docs, target = (read_table(spark, data_dir, t) for t in ("documents", "benchmark"))
    return resampling.importance_ranks(docs, target, 5).select("doc_id", "n_features", "weight", "score", "rank")


def lexicon_encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to, by way of a lexicon of frequent words."""
    return lexicon_bpe.round_trip_digests(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizer_dir))
