"""Importance resampling: drawing the documents that read most like a target collection.

Runs of one to three words are hashed into buckets, and each bucket gains by how
much more common it is in the target texts than in the documents. The gains of
a document's runs, with a random part added, give its score, and the highest
scores are drawn.

Texts are worked on in Arrow batches: lower-cased, split and flattened into one
list of words, which is dictionary-encoded. Shifting the dictionary indices by
a place forms the longer runs, so that only distinct runs have to be hashed.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellflow.llm.rows import ROW_KEY, row_key
from wellflow.session import materialize

#: What lies between words: all ASCII characters but digits and letters, once A to Z are lower-cased.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BUCKETS = 10_000
LONGEST_RUN = 3
#: Bytes of text worked on at once; a longer text is taken alone.
SLICE_BYTES = 4_000_000
#: Tasks that add up the bucket counts of all others.
SUMMING_TASKS = 16


def in_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """An array of texts in consecutive slices of about ``size`` bytes."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + size, side="right")))
        yield texts.slice(start, stop - start)
        start = stop


def word_runs(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length of run, the row that each run lies in and the run's CRC-32."""
    split = pc.split_pattern_regex(pc.ascii_lower(texts), pattern=SEPARATORS)
    words, row = pc.list_flatten(split), pc.list_parent_indices(split)
    real = pc.greater(pc.binary_length(words), 0)  # a text may begin or end between words
    words, row = words.filter(real).dictionary_encode(), row.filter(real).to_numpy()
    word = words.indices.to_numpy().astype(np.int64)
    tails = [b" " + w for w in words.dictionary.cast(pa.binary()).to_pylist()]
    sums = np.fromiter((zlib.crc32(t[1:]) for t in tails), np.int64, len(tails))
    run = word
    yield row, sums[run]
    for length in range(2, LONGEST_RUN + 1):
        # A run is known by the number of the run one word shorter and that of its last word.
        whole = row[:len(row) - length + 1] == row[length - 1:]
        starts = np.flatnonzero(whole)
        known = pa.array(run[starts] * max(len(tails), 1) + word[starts + length - 1]).dictionary_encode()
        before, last = np.divmod(known.dictionary.to_numpy(), max(len(tails), 1))
        sums = np.fromiter(map(zlib.crc32, map(tails.__getitem__, last.tolist()), sums[before].tolist()), np.int64, len(before))
        run = np.zeros(len(word), np.int64)
        run[starts] = known.indices.to_numpy()
        yield row[starts], sums[run[starts]]


def bucket_counts(texts: DataFrame, column: str = "text") -> np.ndarray:
    """How many runs of all texts fall into each bucket.

    Every task adds up its own; a few tasks add those up, so the driver
    receives the same few vectors whatever the number of texts.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in in_slices(batch[0]):
                for _, sums in word_runs(part):
                    total += np.bincount(sums % BUCKETS, minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["counts"])

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for counts in batch["counts"]:
                total += np.frombuffer(counts.as_py(), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["counts"])

    sums = texts.select(column).mapInArrow(count, "counts binary").repartition(SUMMING_TASKS).mapInArrow(add, "counts binary")
    return sum((np.frombuffer(r["counts"], np.int64) for r in sums.collect()), np.zeros(BUCKETS, np.int64))


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log-ratio between each bucket's share of the target's runs and of the corpus's."""
    all_corpus, all_target = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log(float(t + 1) * all_corpus / (float(s + 1) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def _weighed(gains: np.ndarray):
    kind = pa.struct([("words", pa.int64()), ("features", pa.int64()), ("weight", pa.int64())])

    @F.arrow_udf("struct<words long, features long, weight long>")
    def weigh(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            made = [pa.array([], kind)]
            for part in in_slices(texts):
                found = [(row, gains[sums % BUCKETS]) for row, sums in word_runs(part)]
                counts = [np.bincount(row, minlength=len(part)) for row, _ in found]
                # Sums of whole numbers stay exact in double precision.
                weight = sum(np.bincount(row, weights=gain, minlength=len(part)) for row, gain in found)
                made.append(pa.StructArray.from_arrays(
                    [pa.array(x.astype(np.int64)) for x in (counts[0], sum(counts), weight)], fields=list(kind)))
            yield pa.concat_arrays(made)

    return weigh("text")


def importance_ranks(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document, and its row key.

    ``docs`` and ``target`` hold their texts in the column ``text``. Of the
    documents with at least ``min_words`` words, ``percent`` in a hundred are
    drawn: the highest scores, ties to the smaller id. They are numbered from 1
    in ``rank``, which is null for all others. The random part of a score
    depends on ``seed`` and the id alone.

    Null and empty texts have no runs and weigh 0. Documents without an id
    share one random part and come last among equal scores. Repeated rows each
    count and can each be drawn.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double")
    luck = F.floor(-1000 * F.log(-F.log((noise + 0.5) / 4294967296)))
    weighed = materialize(docs.select(F.col("doc_id").cast("long").alias("doc_id"), *row_key(), _weighed(gains).alias("made")), "resampling_weights")
    rows = weighed.select("doc_id", *ROW_KEY, F.col("made.features").alias("n_features"), F.col("made.weight").alias("weight"),
                          (F.col("made.weight") + luck).alias("score"), (F.col("made.words") >= min_words).alias("able"))
    # The rows are sorted over the whole cluster; a row's number within its part and the sizes of the parts before give its rank.
    row_number = F.monotonically_increasing_id()
    ordered = materialize(rows.orderBy(F.desc("able"), F.desc("score"), F.asc_nulls_last("doc_id"))
                          .withColumn("part", F.shiftright(row_number, 33)).withColumn("place", row_number.bitwiseAND((1 << 33) - 1)), "resampling_order")
    sizes = ordered.groupBy("part").agg(F.count(F.lit(1)).alias("n"), F.count_if("able").alias("able")).orderBy("part").collect()
    before = np.cumsum([0, *(r["n"] for r in sizes)]).tolist()
    drawn = sum(r["able"] for r in sizes) * percent // 100
    starts = docs.sparkSession.createDataFrame([(r["part"], b) for r, b in zip(sizes, before, strict=False)], "part long, before long")
    rank = F.col("before") + F.col("place") + 1
    return (ordered.join(F.broadcast(starts), "part")
            .select("doc_id", *ROW_KEY, "n_features", "weight", "score", F.when(F.col("able") & (rank <= drawn), rank).alias("rank")))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42) -> DataFrame:
    """The drawn documents, whole and with all their columns (see ``importance_ranks``).

    Of rows that are equal in id and text, all come if one is drawn.
    """
    drawn = importance_ranks(docs, target, percent, min_words, seed).where("rank IS NOT NULL").select(*ROW_KEY)
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    keyed = packed.select("row", *row_key(F.col("row.doc_id"), F.col("row.text")))
    return keyed.join(drawn, ROW_KEY, "left_semi").select("row.*")
