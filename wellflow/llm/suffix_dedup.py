"""Removing passages that occur more than once, to the byte, by bucket-pointer refinement.

A byte goes when a string of ``length`` bytes covers it that also starts
anywhere else, in any document. Suffixes are sorted as far as that question
needs:

1. Every window of ``length`` bytes picks the q-gram in it whose hash is
   smallest. Equal windows pick equal q-grams, so these are the initial
   buckets, and neighbouring windows that share their pick travel as one run.
2. A bucket with a single run is done. Runs of a bucket whose whole text is
   equal settle each other. Only buckets whose runs differ need their texts,
   one copy of each.
3. There the suffixes at every byte are ranked by their first q bytes, and the
   buckets are refined by sorting on the bucket identifiers of later offsets:
   q bytes on, then 2q, each pass reusing the identifiers that the last one
   updated. Windows left in one bucket are equal.

Buckets are dealt over the cluster by their q-gram. The few that hold more
text than a task should see are counted window by window instead.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from wellflow.llm.groups import group_starts, whole_groups
from wellflow.llm.rows import ROW_KEY, row_key
from wellflow.session import materialize

#: Bytes of a repeated string that is removed.
LENGTH = 200
#: Bytes hashed at a time; longer texts are read in parts that overlap.
BLOCK = 1 << 20
#: Bytes of text in one bucket that a task refines; larger buckets are counted window by window.
BUCKET_BYTES = 4_000_000

_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(2024).integers(0, 2 ** 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class Hashes:
    """Hashes of any substring of a byte array, from sums over its beginnings."""

    up = down = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        if len(self.up) <= len(data):
            size = max(len(data) + 1, BLOCK + LENGTH)
            Hashes.up, Hashes.down = _powers(_BASE, size), _powers(pow(_BASE, -1, 2 ** 64), size)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[data] * self.up[:len(data)], out=self.sums[1:])

    def every(self, size: int) -> np.ndarray:
        """The hash of the ``size`` bytes from each place."""
        x = (self.sums[size:] - self.sums[:-size]) * self.down[:len(self.sums) - size]
        return mixed(x)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.down[start])


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def _smallest(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` neighbours, from running minima within blocks of that width."""
    n = len(x)
    padded = np.full(-(-n // width) * width, np.iinfo(x.dtype).max, x.dtype)
    padded[:n] = x
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n - width + 1], ahead[width - 1:n])


def window_runs(data: np.ndarray, ends: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Runs of windows that pick the same q-gram, in texts laid end to end.

    ``start`` and ``windows`` say where a run lies, ``bucket`` is its q-gram's
    hash, ``content`` the hash of all it covers, and ``repeats`` is true when
    the q-gram lies in it more than once.
    """
    q = length // 4
    hashes = Hashes(data)
    grams = hashes.every(q)
    pick = _smallest(grams, length - q + 1)
    inside = np.ones(len(pick), bool)
    for e in ends[:-1].tolist():
        inside[max(0, e - length + 1):e] = False
    change = np.ones(len(pick), bool)
    change[1:] = (pick[1:] != pick[:-1]) | (inside[1:] != inside[:-1])
    first = np.flatnonzero(change)
    after = np.append(first[1:], len(pick))
    left = np.zeros(len(pick) + 1, np.int64)  # windows whose pick drops out while an equal one remains
    np.cumsum(np.append((grams[:len(pick) - 1] == pick[:-1]) & ~change[1:], False), out=left[1:])
    keep = inside[first]
    first, after = first[keep], after[keep]
    return {"start": first, "windows": after - first, "bucket": pick[first].view(np.int64),
            "content": hashes.of(first, after + length - 1).view(np.int64), "repeats": left[after] > left[first]}


def _laid_out(texts: list[bytes | None], length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts end to end in blocks: bytes, and each part's end, text number and place in its text."""
    parts, size = [], 0
    for i, t in enumerate(texts):
        for at in range(0, max(1, len(t or b"") - length + 1), BLOCK):
            part = (t or b"")[at:at + BLOCK + length - 1]
            if len(part) < length:
                continue
            if size + len(part) > BLOCK and parts:
                yield _block(parts)
                parts, size = [], 0
            parts.append((part, i, at))
            size += len(part)
    if parts:
        yield _block(parts)


def _block(parts: list[tuple[bytes, int, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    texts, rows, places = zip(*parts, strict=True)
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum([len(t) for t in texts]), np.array(rows), np.array(places)


def _runs(docs: DataFrame, length: int) -> DataFrame:
    """The window runs of every document, with its row key."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, ends, rows, places in _laid_out(batch["body"].to_pylist(), length):
                found = window_runs(data, ends, length)
                part = np.searchsorted(ends, found["start"], side="right")
                begins = np.concatenate([[0], ends[:-1]])
                keys = batch.select(ROW_KEY).take(pa.array(rows[part]))
                yield pa.RecordBatch.from_arrays(
                    [*keys.columns, pa.array(found["start"] - begins[part] + places[part]), pa.array(found["windows"].astype(np.int32)),
                     pa.array(found["repeats"]), pa.array(found["bucket"]), pa.array(found["content"])],
                    [*ROW_KEY, "start", "windows", "repeats", "bucket", "content"])

    return docs.select(*ROW_KEY, "body").mapInArrow(
        run, "key_id long, key_text long, start long, windows int, repeats boolean, bucket long, content long")


def equal_windows(data: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """For each place in texts laid end to end, whether its window of ``length`` bytes starts anywhere else too.

    The suffixes' buckets are refined by sorting on the identifiers of later offsets.
    """
    size = length // 4
    n = len(data)
    rank = np.full(n, -1)
    rank[:n - size + 1] = np.unique(Hashes(data).every(size), return_inverse=True)[1]
    while size < length:
        step = min(size, length - size)
        places = np.arange(n - size - step + 1)
        pairs = rank[places] * np.int64(n + 1) + rank[places + step]
        rank = np.full(n, -1)
        rank[:len(places)] = np.unique(pairs, return_inverse=True)[1]
        size += step
    whole = np.zeros(n, bool)
    for a, e in zip(np.concatenate([[0], ends[:-1]]).tolist(), ends.tolist(), strict=True):
        whole[a:max(a, e - length + 1)] = True
    count = np.bincount(rank[whole], minlength=1)
    out = np.zeros(n, bool)
    out[whole] = count[rank[whole]] > 1
    return out


def _true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.diff(np.concatenate([[0], mask.astype(np.int8), [0]]))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


_RANGES = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))


def _refined(runs: DataFrame, length: int) -> DataFrame:
    """``bucket``, ``content`` and the ``ranges`` of a run's windows that start elsewhere too, for runs with their ``body``."""
    def refine(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["bucket"]):
            starts = group_starts(table, ["bucket"])
            bodies = table["body"].to_pylist()
            sizes = np.cumsum([0, *map(len, bodies)])
            a = 0
            while a < len(starts) - 1:  # whole buckets, about a block at a time
                b = max(a + 1, int(np.searchsorted(sizes[starts], sizes[starts[a]] + BLOCK)) - 1)
                lo, hi = starts[a], starts[b]
                ends = sizes[lo + 1:hi + 1] - sizes[lo]
                equal = equal_windows(np.frombuffer(b"".join(bodies[lo:hi]), np.uint8), ends, length)
                first, end = _true_runs(equal)
                row = np.searchsorted(ends, first, side="right")
                begin = np.concatenate([[0], ends[:-1]])[row]
                cut, at = np.unique(row, return_index=True)
                pairs = pa.StructArray.from_arrays([pa.array(first - begin), pa.array(end - begin)], ["first", "end"])
                lists = pa.ListArray.from_arrays(pa.array(np.append(at, len(row)).astype(np.int32)), pairs)
                own = table.slice(lo, hi - lo).select(["bucket", "content"]).take(pa.array(cut)).combine_chunks()
                if len(cut):
                    yield pa.RecordBatch.from_arrays([own["bucket"].chunk(0), own["content"].chunk(0), lists],
                                                     ["bucket", "content", "ranges"])
                a = b

    return (runs.select("bucket", "content", "body").repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(refine, "bucket long, content long, ranges array<struct<first long, end long>>"))


def _counted(runs: DataFrame, length: int) -> DataFrame:
    """The same as ``_refined``, by counting equal windows over the cluster."""
    @F.arrow_udf("array<long>")
    def windows(bodies: pa.Array) -> pa.Array:
        return pa.array([Hashes(np.frombuffer(b.as_py(), np.uint8)).every(length).view(np.int64) for b in bodies], pa.list_(pa.int64()))

    @F.arrow_udf("array<struct<first long, end long>>")
    def ranges(places: pa.Array) -> pa.Array:
        out = []
        for p in places:
            own = np.unique(np.array(p.as_py(), np.int64))
            cuts = np.flatnonzero(np.diff(own) > 1) + 1
            out.append([{"first": int(x[0]), "end": int(x[-1]) + 1} for x in np.split(own, cuts)])
        return pa.array(out, _RANGES)

    each = runs.select("bucket", "content", F.posexplode(windows("body")).alias("place", "window"))
    twice = each.groupBy("bucket", "window").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return (each.join(twice, ["bucket", "window"], "left_semi").groupBy("bucket", "content")
            .agg(F.collect_set("place").alias("places")).select("bucket", "content", ranges("places").alias("ranges")))


@F.arrow_udf(BinaryType())
def _packed(bodies: pa.Array) -> pa.Array:
    pack = zstandard.ZstdCompressor(level=1).compress
    return pa.array([pack(b.as_py() or b"") for b in bodies], pa.binary())


def _bodies(texts: DataFrame, needed: DataFrame, length: int) -> DataFrame:
    """The text that each needed run covers, read from a document that holds it."""
    wanted = needed.groupBy("at.key_id", "at.key_text").agg(
        F.collect_list(F.struct("bucket", "content", "crowded", "at.start", "windows")).alias("runs"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for packed, runs in zip(batch["packed"], batch["runs"], strict=True):
                text, own = unpack(packed.as_py()), runs.values.flatten()
                bodies = [text[s:s + n + length - 1] for s, n in zip(own[3].to_pylist(), own[4].to_pylist(), strict=True)]
                yield pa.RecordBatch.from_arrays([*own[:3], pa.array(bodies, pa.binary())], ["bucket", "content", "crowded", "body"])

    return (texts.join(wanted, ROW_KEY).select("packed", "runs")
            .mapInArrow(cut, "bucket long, content long, crowded boolean, body binary"))


def repeated_ranges(docs: DataFrame, length: int = LENGTH, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """The row key of each document with repeated strings, and ``ranges``: where such strings start, end exclusive.

    ``docs`` holds the row key, ``body`` (the text's bytes) and ``packed`` (the same, compressed).
    """
    runs = _runs(docs, length)
    shared = (runs.groupBy("bucket").agg(F.sum(F.when(F.col("repeats"), 2).otherwise(1)).alias("n"))
              .where("n > 1").select("bucket"))
    runs = materialize(runs.join(shared, "bucket"), "repeat_runs")
    texts = runs.groupBy("bucket", "content").agg(
        F.count(F.lit(1)).alias("copies"), F.max("repeats").alias("repeats"), F.max("windows").alias("windows"),
        F.min(F.struct(*ROW_KEY, "start")).alias("at"))
    texts = materialize(texts, "repeat_texts")
    buckets = texts.groupBy("bucket").agg(F.count(F.lit(1)).alias("texts"), F.sum(F.col("windows") + (length - 1)).alias("bytes"))
    needed = (texts.join(buckets, "bucket").where("texts > 1 OR (repeats AND copies = 1)")
              .withColumn("crowded", F.col("bytes") > bucket_bytes))
    bodies = materialize(_bodies(docs.select(*ROW_KEY, "packed"), needed, length), "repeat_bodies")
    found = _refined(bodies.where("NOT crowded"), length).unionByName(_counted(bodies.where("crowded"), length))
    everywhere = F.array(F.struct(F.lit(0).cast("long").alias("first"), F.col("windows").cast("long").alias("end")))
    settled = (texts.where("copies > 1").select("bucket", "content", everywhere.alias("ranges"))
               .unionByName(found.join(texts.where("copies = 1").select("bucket", "content"), ["bucket", "content"], "left_semi")))
    moved = F.transform("ranges", lambda r: F.struct((r["first"] + F.col("start")).alias("first"), (r["end"] + F.col("start")).alias("end")))
    return (runs.select("bucket", "content", *ROW_KEY, "start").join(settled, ["bucket", "content"])
            .select(*ROW_KEY, moved.alias("ranges"))
            .groupBy(*ROW_KEY).agg(F.flatten(F.collect_list("ranges")).alias("ranges")))


def removed_spans(ranges: list[dict] | None, length: int) -> list[tuple[int, int]]:
    """Maximal runs of bytes that repeated strings cover."""
    spans: list[list[int]] = []
    for a, b in sorted((r["first"], r["end"] + length - 1) for r in ranges or []):
        if spans and a <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], b)
        else:
            spans.append([a, b])
    return [(a, b) for a, b in spans]


_KEPT = "struct<n_bytes long, spans array<struct<start long, end long>>, kept binary>"


def _kept(length: int, whole_letters: bool) -> Column:
    """What is left of a compressed text, and which spans went."""
    kind = pa.struct([("n_bytes", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                      ("kept", pa.binary())])

    def inner(text: bytes, a: int, b: int) -> tuple[int, int]:
        """The part of a span that cuts no UTF-8 character."""
        while a < b and text[a] & 0xC0 == 0x80:
            a += 1
        while a < b < len(text) and text[b] & 0xC0 == 0x80:
            b -= 1
        return a, b

    @F.arrow_udf(_KEPT)
    def keep(packed: pa.Array, ranges: pa.Array) -> pa.Array:
        unpack, out = zstandard.ZstdDecompressor().decompress, []
        for p, r in zip(packed, ranges, strict=True):
            text = unpack(p.as_py())
            spans = removed_spans(r.as_py(), length)
            if whole_letters:
                spans = [inner(text, a, b) for a, b in spans]
            edges = [0, *(x for s in spans for x in s), len(text)]
            out.append({"n_bytes": len(text), "spans": [{"start": a, "end": b} for a, b in spans],
                        "kept": b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))})
        return pa.array(out, kind)

    return keep("packed", "ranges")


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes.

    Null texts count as empty; texts shorter than ``length`` are never cut. A
    repeated row repeats all of its text, so nothing longer than ``length`` stays of it.
    """
    texts = docs.select("doc_id", *row_key(), F.col("text").cast("binary").alias("body")).withColumn("packed", _packed("body"))
    return (texts.select("doc_id", *ROW_KEY, "packed").join(repeated_ranges(texts, length), ROW_KEY, "left")
            .select("doc_id", _kept(length, False).alias("x")).select("doc_id", "x.*"))


def repeat_digests(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256`` of every document."""
    return remove_repeats(docs, length).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def drop_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text`` and ``n_chars``, if there is one, counted anew.

    Characters are never cut in two. Null texts stay null, and documents of which nothing is left stay with an empty text.
    """
    own = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"), *row_key(),
                      F.col("text").isNotNull().alias("has_text"), F.col("text").cast("binary").alias("body"))
    texts = own.withColumn("packed", _packed("body"))
    text = F.when(F.col("has_text"), F.col("x.kept").cast("string"))
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return (texts.select("row", *ROW_KEY, "has_text", "packed").join(repeated_ranges(texts, length), ROW_KEY, "left")
            .select("row", "has_text", _kept(length, True).alias("x"))
            .select(*[new[c].alias(c) if c in new else F.col(f"row.`{c}`").alias(c) for c in docs.columns]))
