"""Byte-level BPE over whole texts, with long texts encoded in overlapping chunks.

A long text is cut into chunks that reach a little into the next, and each
chunk is split into pre-tokens on its own, in parallel. Splitting from a cut
may go wrong at first, but as soon as both neighbours see a boundary at the
same place they agree from there on. The text is stitched at the first such
place, and the pieces between stitches, which are whole pre-tokens, are encoded
in parallel and joined. Where neighbours never agree within their overlap, as
in one very long word, their pieces stay together.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellflow.llm.rows import ROW_KEY, row_key

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of a chunk, and the least that it reaches into the next one.
CHUNK = 65_536
OVERLAP = 256

_PRE_TOKEN = regex.compile(SPLIT)
_WORD_END = re.compile(r"\S(?=\s)")


@cache
def encoding(rank_file: str) -> tiktoken.Encoding:
    """The vocabulary of a ``.tiktoken`` rank file, without special tokens; read once by each process."""
    with open(rank_file, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def overlapping_chunks(text: str, size: int = CHUNK, overlap: int = OVERLAP) -> list[tuple[int, int, str]]:
    """``(start, next start, body)`` of chunks that cover a text; the last one's next start is the text's length.

    Each body runs on past the next start by ``overlap`` characters and to the
    end of a word there, where any two ways of splitting agree.
    """
    chunks, start, after = [], 0, min(size, len(text))
    while after < len(text) and (word := _WORD_END.search(text, after + overlap)):
        chunks.append((start, after, text[start:word.end()]))
        start, after = after, min(max(after + size, word.end()), len(text))
    return [*chunks, (start, len(text), text[start:])]


def encode_chunk(vocabulary: tiktoken.Encoding, start: int, after: int, body: str, overlap_end: int) -> dict:
    """Encodes a chunk up to where it agrees with the next one (``stitch``, a place in the text).

    ``heads`` are the boundaries seen up to ``overlap_end``, one of which is
    where the last chunk stops, and ``skips`` the ids before each of them.
    """
    cuts = [m.start() for m in _PRE_TOKEN.finditer(body)]
    stitch = len(body)
    if after - start < len(body):
        other = {after - start + m.start() for m in _PRE_TOKEN.finditer(body[after - start:])}
        stitch = next((c for c in cuts if c in other and not body[c - 1].isspace()), len(body))
    heads, skips, ids, at = [], [], [], 0
    for cut in (c for c in cuts if 0 < c <= min(overlap_end - start, stitch) and not body[c - 1].isspace()):
        ids += vocabulary.encode_ordinary(body[at:cut])
        at = cut
        heads.append(start + cut)
        skips.append(len(ids))
    ids += vocabulary.encode_ordinary(body[at:stitch])
    return {"stitch": start + stitch, "heads": [start, *heads], "skips": [0, *skips], "ids": ids}


def _encode_short(rank_file: str) -> Column:
    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = encoding(rank_file)
        for texts in batches:
            ids = [vocabulary.encode_to_numpy(t.as_py() or "", disallowed_special=()) for t in texts]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*ids, np.zeros(0, np.uint32)]).astype(np.int32)))
    return encode("text")


def _encode_long(docs: DataFrame, rank_file: str, size: int) -> DataFrame:
    cut_kind = pa.list_(pa.struct([("start", pa.int64()), ("after", pa.int64()), ("overlap_end", pa.int64()), ("body", pa.string())]))
    out_kind = pa.struct([("stitch", pa.int64()), ("heads", pa.list_(pa.int64())), ("skips", pa.list_(pa.int32())),
                          ("ids", pa.list_(pa.int32()))])

    @F.arrow_udf("array<struct<start long, after long, overlap_end long, body string>>")
    def cut(texts: pa.Array) -> pa.Array:
        out = []
        for t in texts:
            chunks = overlapping_chunks(t.as_py(), size)
            ends = [0, *(a + len(body) for a, _, body in chunks)]
            out.append([{"start": a, "after": b, "overlap_end": e, "body": body}
                        for (a, b, body), e in zip(chunks, ends, strict=False)])
        return pa.array(out, cut_kind)

    @F.arrow_udf("struct<stitch long, heads array<long>, skips array<int>, ids array<int>>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = encoding(rank_file)
        for chunks in batches:
            yield pa.array([encode_chunk(vocabulary, **c) for c in chunks.to_pylist()], out_kind)

    def stitched(chunk: Column, i: Column) -> Column:
        before = F.get("chunks", i - 1)["stitch"]
        skip = F.when(i == 0, 0).otherwise(F.get(chunk["skips"], F.array_position(chunk["heads"], before).cast("int") - 1))
        return F.slice(chunk["ids"], skip + 1, F.size(chunk["ids"]))

    chunks = docs.select("doc_id", *row_key(), F.explode(cut("text")).alias("chunk")).repartition(*ROW_KEY, "chunk.start")
    encoded = chunks.select("doc_id", *ROW_KEY, F.col("chunk.start").alias("start"), encode("chunk").alias("made"))
    return (encoded.groupBy("doc_id", *ROW_KEY)
            .agg(F.count_if(F.col("start") == 0).alias("copies"),
                 F.array_sort(F.collect_set(F.struct("start", "made.*"))).alias("chunks"))
            .select("doc_id", F.flatten(F.transform("chunks", stitched)).alias("ids"),
                    F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
            .drop("copy"))


def encode_documents(docs: DataFrame, rank_file: str, chunk: int = CHUNK) -> DataFrame:
    """``doc_id`` and ``ids`` of every document's whole text; a null or empty text has no ids.

    Texts of up to ``chunk`` characters are encoded where they are read; only
    longer ones are cut and dealt out. Repeated rows each give a row.
    """
    rows = docs.select("doc_id", "text")
    is_long = F.coalesce(F.length("text") > chunk, F.lit(False))
    return rows.where(~is_long).select("doc_id", _encode_short(rank_file).alias("ids")).unionByName(
        _encode_long(rows.where(is_long), rank_file, chunk))


def decoded(ids: str | Column, rank_file: str) -> Column:
    """The raw bytes that a column of ids stands for: those of its tokens, one after the other."""
    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = encoding(rank_file)
        tokens = [vocabulary.decode_single_token_bytes(i) for i in range(vocabulary.n_vocab)]
        for lists in batches:
            yield pa.array([b"".join(map(tokens.__getitem__, own.values.to_numpy().tolist())) for own in lists], pa.binary())

    return decode(ids)


def round_trip_digests(docs: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by spaces) and ``decoded_sha256`` of each document."""
    return (encode_documents(docs, rank_file).withColumn("bytes", decoded("ids", rank_file))
            .select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
                    F.sha2("bytes", 256).alias("decoded_sha256")))
