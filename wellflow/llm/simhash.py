"""Near-duplicate documents by SimHash fingerprints.

A fingerprint's 64 bits are read as 32 segments of two bits, and each segment
is mapped to its number of ones. The Manhattan distance of two such count
vectors is never above the number of differing bits, so it is a cheap lower
bound. The segments form six bands. Four differing bits touch at most four
bands, so two near fingerprints agree in the counts of at least two bands:
a grid with one cell for each pair of bands and their counts brings every
near pair together. Within a cell the Manhattan bound is applied first and
the differing bits are counted last.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellflow.llm.groups import deal_in_blocks, group_starts, spanning_links, whole_groups
from wellflow.llm.rows import ROW_KEY, packed_rows, row_key
from wellflow.operators.components import connected_components
from wellflow.session import materialize

SEED = 42
LOW_BITS = 0x5555555555555555
#: Fingerprints of one cell compared in one task; larger cells are split.
BLOCK_ROWS = 20_000
#: Cells of up to so many fingerprints are compared many at a time.
SMALL_CELL = 24


def fingerprint(text: bytes | None, shingle_words: int = 4) -> int:
    """SimHash of one text, unsigned. Words are lower-cased (A-Z only) runs of
    anything but ASCII white space. A text without words, or null, gives 0."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    first = np.concatenate([[0], ends[:-1] + 1])
    k = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    n = len(words) - k + 1
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(first[:n].tolist(), ends[k - 1:].tolist(), strict=True)),
                         np.uint64, n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, 255 * 64):  # sums of up to 255 rows fit in a byte
        bits = np.unpackbits(hashes[i:i + 255 * 64].view(np.uint8), bitorder="little").reshape(-1, 64)
        whole = len(bits) // 255 * 255
        ones += bits[:whole].reshape(-1, 255, 64).sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
        ones += bits[whole:].sum(axis=0, dtype=np.uint8)
    return int(np.packbits(ones * 2 > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id``, the row key and the signed 64-bit ``fingerprint`` of every document."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(t.as_py(), shingle_words) for t in batch["body"]]
            out = np.array(values, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(out)], ["doc_id", *ROW_KEY, "fingerprint"])

    return (docs.select(F.col("doc_id").cast("long"), *row_key(), F.col("text").cast("binary").alias("body"))
            .mapInArrow(run, "doc_id long, key_id long, key_text long, fingerprint long"))


def _bands(max_bits: int) -> list[int]:
    """Bit masks of the segments' bands, two more than ``max_bits``."""
    cuts = np.linspace(0, 32, max_bits + 3).round().astype(int)
    return [sum(3 << (2 * s) for s in range(a, b)) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def _signed(x: int) -> int:
    return x - 2 ** 64 if x >= 2 ** 63 else x


def _unary(x: np.ndarray) -> np.ndarray:
    """Counts of ones by segment in unary (0, 01, 11): their Manhattan distance is the number of differing bits."""
    low = np.uint64(LOW_BITS)
    high = x >> np.uint64(1)
    return ((x | high) & low) | ((x & high & low) << np.uint64(1))


def fingerprint_links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links ``src``, ``dst`` that connect the same fingerprints as all pairs within ``max_bits`` do."""
    x = F.col("fingerprint")
    high = F.shiftrightunsigned(x, 1)
    low = F.lit(LOW_BITS)
    counts = x.bitwiseOR(high).bitwiseAND(low).bitwiseOR(F.shiftleft(x.bitwiseAND(high).bitwiseAND(low), 1))
    cells = [F.xxhash64(F.lit(i), F.col("counts").bitwiseAND(F.lit(_signed(a | b))))
             for i, (a, b) in enumerate(combinations(_bands(max_bits), 2))]
    dealt = (prints.select("fingerprint").distinct().withColumn("counts", counts)
             .select("fingerprint", F.explode(F.array(*cells)).alias("cell")))

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["cell", "lo", "hi"]):
            prints = table["fingerprint"].to_numpy().view(np.uint64)
            counts = _unary(prints)
            starts = group_starts(table, ["cell", "lo", "hi"])
            sizes = np.diff(starts)
            left, right = [], []
            small = np.repeat(np.where(sizes <= SMALL_CELL, starts[1:], 0), sizes)
            for lag in range(1, min(SMALL_CELL, int(sizes.max(initial=1)))):
                at = np.flatnonzero(small > np.arange(len(prints)) + lag)
                at = at[np.bitwise_count(counts[at] ^ counts[at + lag]) <= max_bits]
                at = at[np.bitwise_count(prints[at] ^ prints[at + lag]) <= max_bits]
                left.append(at)
                right.append(at + lag)
            for k in np.flatnonzero(sizes > SMALL_CELL):
                own, own_counts = prints[starts[k]:starts[k + 1]], counts[starts[k]:starts[k + 1]]

                def near(a, b):
                    hits = np.bitwise_count(own_counts[a][:, None] ^ own_counts[b][None, :]) <= max_bits
                    i, j = np.nonzero(hits)
                    hits[i, j] = np.bitwise_count(own[a][i] ^ own[b][j]) <= max_bits
                    return hits

                a, b = spanning_links(len(own), near)
                left.append(a + starts[k])
                right.append(b + starts[k])
            if left:
                a, b = (prints[np.concatenate(s)].view(np.int64) for s in (left, right))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["src", "dst"])

    keys = ["cell", "lo", "hi"]
    return (deal_in_blocks(dealt, "cell", "fingerprint", BLOCK_ROWS).select(*keys, "fingerprint")
            .repartition(*keys).sortWithinPartitions(*keys)
            .mapInArrow(link, "src long, dst long"))


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id``, and its row key.

    Documents link when their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest document id reachable by links.
    Texts that are null, empty or blank share fingerprint zero. Null ids are
    never chosen as ``component_id`` unless a component has no other.
    """
    prints = materialize(fingerprints(docs, shingle_words), "fingerprints")
    groups = connected_components(fingerprint_links(prints, max_bits),
                                  prints.select(F.col("fingerprint").alias("node")))
    members = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    members = members.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint")
    smallest = members.groupBy("component").agg(F.min("first").alias("component_id"))
    named = members.join(smallest, "component").select("fingerprint", "component", "component_id")
    return (prints.join(named, "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                    "component_id", *ROW_KEY, "component"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one row left of each group of near duplicates, the one with the smallest id."""
    found = near_duplicates(docs, shingle_words, max_bits)
    best = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), *ROW_KEY)).alias("best")
    keep = found.groupBy("component").agg(best).select("best.key_id", "best.key_text")
    kept = packed_rows(docs).join(keep, ROW_KEY, "left_semi")
    once = kept.withColumn("copy", F.row_number().over(_by_key()))
    return once.where("copy = 1").select("row.*")


def _by_key():
    from pyspark.sql import Window
    return Window.partitionBy(*ROW_KEY).orderBy(F.lit(1))
