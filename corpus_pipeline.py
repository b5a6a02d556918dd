"""From raw documents to packed training sequences.

Each stage takes the documents that the last one kept and returns them
filtered or rewritten, with the same columns; the last returns the packed
sequences. Between stages the documents are written as Parquet, so a lost
executor never repeats more than one stage.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellflow.llm import packing, pii, simhash, suffix_dedup, toxicity
from wellflow.llm.queries import tokenizer_file
from wellflow.llm.rows import ROW_KEY, row_key
from wellflow.session import materialize
from wellflow.tables import read_table


def toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose toxicity score is 0.7 or more."""
    return toxicity.drop_toxic(docs, read_table(spark, sf_dir, "labels"), 0.7)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document, the one with the smallest id, of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages out that occur more than once in what is left."""
    return suffix_dedup.drop_repeats(docs, 200)


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data by the name of its kind."""
    out = docs.withColumn("text", pii.redacted("text"))
    return out.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else out


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents into sequences of 2048 tokens."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), 2048)


STAGES = [
    ("toxicity", toxic),
    ("simhash_near_dedup", near_duplicates),
    ("suffix_array_dedup", repeated_passages),
    ("personal_data", personal_data),
    ("best_fit_packing", sequences),
]


def after_each_stage(spark: SparkSession, sf_dir: str) -> Iterator[tuple[str, DataFrame]]:
    """The ``documents`` table of ``sf_dir`` and what each stage in turn makes of it, with the stage's name."""
    docs = read_table(spark, sf_dir, "documents")
    yield "documents", docs
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
        yield name, docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn, from the ``documents`` table of ``sf_dir``."""
    for _, docs in after_each_stage(spark, sf_dir):
        pass
    return docs


def _text_tokens(made: DataFrame, known: DataFrame | None) -> DataFrame:
    """The number of tokens of each row's text, by row key. Only texts that ``known`` does not hold yet are encoded."""
    if known is not None:
        changed = materialize(made.select(*row_key()).join(known, ROW_KEY, "left_anti").distinct(), "changed_texts")
        made = made.select("doc_id", "text", *row_key()).join(changed, ROW_KEY, "left_semi").select("doc_id", "text")
    pieces = packing.token_pieces(made, tokenizer_file("word_bpe_49k.json"), 2048)
    counts = materialize(pieces.groupBy(*ROW_KEY).agg(F.max(F.col("start") + F.col("length")).alias("tokens")), "text_tokens")
    return counts if known is None else known.union(counts)


def stage_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents, characters and tokens at the start and after each stage, to watch what each one removes.

    Tokens are those that packing counts, with one end id a document. A text is
    encoded when it first appears, and again only after a stage has changed it.
    Packed sequences hold ids instead of text, so their characters are null.
    """
    known, rows = None, []
    for step, (name, made) in enumerate(after_each_stage(spark, sf_dir)):
        packed = "ids" in made.columns
        if not packed:
            known = _text_tokens(made, known)
        whole = made.where("piece = 0") if packed else made
        size = F.lit(None) if packed else F.coalesce(F.sum(F.length("text")), F.lit(0))
        documents = whole.agg(F.count(F.lit(1)).alias("documents"), size.cast("long").alias("characters"))
        counted = made.select(F.col("length").alias("tokens")) if packed else made.select(*row_key()).join(known, ROW_KEY)
        tokens = counted.agg(F.coalesce(F.sum("tokens"), F.lit(0)).alias("tokens"))
        rows.append(documents.select(F.lit(step).alias("step"), F.lit(name).alias("stage"), "documents", "characters", tokens.scalar().alias("tokens")))
    return reduce(DataFrame.union, rows)
