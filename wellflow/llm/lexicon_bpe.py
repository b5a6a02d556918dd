"""Byte-level BPE through a lexicon of frequent words, held as a minimal acyclic transducer.

The words that a corpus uses most are encoded once and compiled into an
automaton that shares their beginnings and their endings. Its arcs carry
numbers that add up to a word's place in a list of token ids. Spark sends the
compiled file to every executor, where all tasks map the same pages into
memory. Words that the lexicon does not hold are merged exactly by the
vocabulary's own model.
"""

from __future__ import annotations

import hashlib
import json
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wellflow.llm.resampling import in_slices
from wellflow.session import materialize, run_dir

#: Words that the lexicon holds, and the bytes of the longest.
LEXICON_WORDS = 65_536
LONGEST_WORD = 60
#: Merged words that a process remembers before it starts afresh.
CACHED_WORDS = 100_000
#: Bytes of text that a task encodes at once, and documents that it decodes at once.
SLICE_BYTES, SLICE_DOCUMENTS = 2_000_000, 500
#: White space as the vocabulary's split pattern sees it.
SPACES = "\t\n\v\f\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def _latin(category: str) -> str:
    return "".join(c for c in map(chr, range(256)) if unicodedata.category(c)[0] == category)


#: How byte-level vocabularies split a text, spelt out for Latin letters (U+0000 to U+00FF).
LATIN_SPLIT = re.compile(
    f"'s|'t|'re|'ve|'m|'ll|'d| ?[{_latin('L')}]+| ?[{_latin('N')}]+| ?[^{SPACES}{_latin('L')}{_latin('N')}]+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+")
#: The same for white space alone: no word reaches past such a part.
PARTS = re.compile(f" ?[^{SPACES}]+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+")


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class Vocabulary:
    """A byte-level vocabulary file of the ``tokenizers`` library, taken apart into splitting and merging."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.letters = byte_letters()
        self.merged: dict[str, list[int]] = {}
        with open(path, encoding="utf-8") as f:
            self.special = {t["content"]: t["id"] for t in json.load(f)["added_tokens"]}
        names = sorted(self.special, key=len, reverse=True)
        self.at_special = re.compile("(" + "|".join(map(re.escape, names)) + ")") if names else None

    def split(self, text: str) -> list[str]:
        """The words of a text, with its white space; names of special tokens are words of their own."""
        if self.at_special and self.at_special.search(text):
            return [w for part in self.at_special.split(text) for w in ([part] if part in self.special else self._words(part))]
        return self._words(text)

    def _words(self, text: str) -> list[str]:
        if _is_latin(text):
            return LATIN_SPLIT.findall(text)
        return [w for part in PARTS.findall(text) for w in (LATIN_SPLIT.findall(part) if _is_latin(part) else self._library_words(part))]

    def _library_words(self, part: str) -> list[str]:
        return [part[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(part)]

    def merge(self, word: str) -> list[int]:
        """The ids of a word, exactly as the vocabulary's model merges its bytes."""
        ids = self.merged.get(word)
        if ids is None:
            if len(self.merged) >= CACHED_WORDS:
                self.merged.clear()
            if word in self.special:
                ids = [self.special[word]]
            else:
                ids = [t.id for t in self.tokenizer.model.tokenize("".join(map(self.letters.__getitem__, word.encode())))]
            self.merged[word] = ids
        return ids

    def token_bytes(self) -> pa.Array:
        """The bytes that each id stands for."""
        byte_of = {letter: b for b, letter in self.letters.items()}
        names = {i: name for name, i in self.tokenizer.get_vocab(with_added_tokens=True).items()}
        special = set(self.special.values())
        return pa.array([names[i].encode() if i in special else bytes(map(byte_of.__getitem__, names[i])) if i in names else b""
                         for i in range(max(names) + 1)], pa.large_binary())


def _is_latin(text: str) -> bool:
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


@cache
def vocabulary(path: str) -> Vocabulary:
    """One for each process, so that a worker's next task finds the words of its last."""
    return Vocabulary(path)


def compile_lexicon(ids_of: dict[bytes, list[int]]) -> bytes:
    """The minimal transducer of the given words as an Arrow file, which can be mapped into memory."""
    words = sorted(ids_of)
    states: dict[tuple, int] = {}

    def state(low: int, high: int, depth: int) -> int:
        """The state after the first ``depth`` bytes that ``words[low:high]`` share; equal endings give the same one."""
        ends = low < high and len(words[low]) == depth
        arcs, at = [], low + ends
        while at < high:
            byte, first = words[at][depth], at
            while at < high and words[at][depth] == byte:
                at += 1
            arcs.append((byte, state(first, at, depth + 1), first - low))
        return states.setdefault((ends, *arcs), len(states))

    start = state(0, len(words), 0)
    arcs = sorted((n << 8 | byte, to, add) for (_, *out), n in states.items() for byte, to, add in out)
    columns = {"start": [start], "ends": [int(ends) for ends, *_ in states], "arc": [a for a, _, _ in arcs], "to": [t for _, t, _ in arcs],
               "add": [n for _, _, n in arcs], "ids": [i for w in words for i in ids_of[w]],
               "first": np.cumsum([0, *(len(ids_of[w]) for w in words)]).tolist()}
    batch = pa.RecordBatch.from_arrays([pa.array([values], pa.list_(pa.int32())) for values in columns.values()], list(columns))
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, batch.schema) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


class Lexicon:
    """A compiled lexicon, read where it lies in memory."""

    def __init__(self, source: pa.NativeFile | pa.Buffer):
        batch = pa.ipc.open_file(source).get_batch(0)
        self.start, self.ends, self.arc, self.to, self.add, ids, first = (c.values.to_numpy() for c in batch.columns)
        self.ids = pa.ListArray.from_arrays(pa.array(first), pa.array(ids))

    def places(self, words: pa.Array) -> np.ndarray:
        """Each word's place in ``ids``, or -1; all words take a step through the automaton at once."""
        _, offsets, data = words.buffers()
        offsets = np.frombuffer(offsets, np.int32)[words.offset:words.offset + len(words) + 1].astype(np.int64)
        data, length = np.frombuffer(data or b"", np.uint8), np.diff(offsets)
        place, at = np.full(len(words), -1, np.int64), np.flatnonzero(length <= LONGEST_WORD)
        state, total = np.full(len(at), self.start[0], np.int64), np.zeros(len(at), np.int64)
        for depth in range(LONGEST_WORD + 1):
            done = length[at] == depth
            known = done & (self.ends[state] == 1)
            place[at[known]] = total[known]
            at, state, total = at[~done], state[~done], total[~done]
            if not len(at) or not len(self.arc):
                break
            step = state << 8 | data[offsets[at] + depth]
            arc = np.minimum(np.searchsorted(self.arc, step), len(self.arc) - 1)
            alive = self.arc[arc] == step
            at, arc = at[alive], arc[alive]
            state, total = self.to[arc].astype(np.int64), total[alive] + self.add[arc]
        return place


@cache
def mapped_lexicon(path: str) -> Lexicon:
    """The lexicon file at ``path``, mapped once by each process."""
    return Lexicon(pa.memory_map(path))


def frequent_words(docs: DataFrame, most: int) -> list[str]:
    """The most frequent runs of letters in the column ``text``, counted over all texts: up to ``most`` of them.

    The driver first receives how many words there are of each magnitude, and
    then only the words of those magnitudes that fit.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [pc.value_counts(pc.list_flatten(pc.split_pattern_regex(texts, pattern=r"[^\p{L}]+"))) for texts in in_slices(batch["text"])]
            words = pa.Table.from_arrays([pa.chunked_array([f.field(i) for f in found], kind) for i, kind in enumerate((pa.string(), pa.int64()))], ["word", "n"])
            yield from words.group_by("word").aggregate([("n", "sum")]).rename_columns(["word", "n"]).to_batches()

    counts = docs.select("text").mapInArrow(count, "word string, n long").where(F.octet_length("word").between(1, LONGEST_WORD - 1))
    magnitude = F.floor(8 * F.log2("n"))
    words = materialize(counts.groupBy("word").agg(F.sum("n").alias("n")).where("n > 1").withColumn("magnitude", magnitude), "lexicon_words")
    least, room = None, most
    for r in words.groupBy("magnitude").count().orderBy(F.desc("magnitude")).collect():
        room -= r["count"]
        if room < 0:
            break
        least = r["magnitude"]
    return [] if least is None else [r["word"] for r in words.where(F.col("magnitude") >= least).select("word").collect()]


def share_file(spark: SparkSession, name: str, content: bytes) -> str:
    """Writes a small file to the shared folder and has Spark bring it to every executor; returns its name there."""
    folder = run_dir(spark, "files")
    name = f"{folder.rsplit('-', 1)[1]}-{name}"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")
    out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    out.write(bytearray(content))
    out.close()
    spark.sparkContext.addFile(path.toString())
    return name


def _encode(texts: pa.Array, words: Vocabulary, lexicon: Lexicon) -> pa.Array:
    split = [words.split(t.as_py() or "") for t in texts]
    coded = pa.array([w for own in split for w in own], pa.string()).dictionary_encode()
    distinct = coded.dictionary
    place = lexicon.places(distinct)
    unseen = np.flatnonzero(place < 0)
    place[unseen] = len(lexicon.ids) + np.arange(len(unseen))
    merged = pa.array(map(words.merge, distinct.take(pa.array(unseen)).to_pylist()), pa.list_(pa.int32()))
    ids = pa.concat_arrays([lexicon.ids, merged]).take(pa.array(place[coded.indices.to_numpy()]))
    ends = np.cumsum([0, *map(len, split)])
    return pa.ListArray.from_arrays(pa.array(ids.offsets.to_numpy()[ends] - ids.offsets[0].as_py(), pa.int32()), ids.flatten())


def _share_lexicon(docs: DataFrame, vocabulary_file: str, most: int) -> str:
    """Compiles the most frequent words of ``docs`` and sends them to the executors; returns the file's name there."""
    merge = vocabulary(vocabulary_file).merge
    compiled = compile_lexicon({f" {w}".encode(): merge(f" {w}") for w in frequent_words(docs, most)})
    return share_file(docs.sparkSession, "lexicon.arrow", compiled)


def encode_documents(docs: DataFrame, vocabulary_file: str, lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """``doc_id`` and ``ids`` of every document's whole text, as the library encodes it without adding special tokens.

    The names of special tokens in a text become their ids. Null and empty
    texts have no ids, and repeated rows each give a row. The size of the
    lexicon changes the time taken, never the ids.
    """
    name = _share_lexicon(docs, vocabulary_file, lexicon_words)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words, lexicon = vocabulary(vocabulary_file), mapped_lexicon(SparkFiles.get(name))
        for texts in batches:
            yield pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *(_encode(t, words, lexicon) for t in in_slices(texts, SLICE_BYTES))])

    return docs.select("doc_id", encode("text").alias("ids"))


def _decode(lists: pa.Array, tokens: pa.Array) -> pa.Array:
    _, places, data = tokens.take(lists.flatten()).buffers()
    ends = np.frombuffer(places, np.int64)[lists.offsets.to_numpy() - lists.offsets[0].as_py()]
    data = memoryview(data or b"")
    return pa.array([str(data[a:b], "utf-8", "replace") for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.string())


def decoded(ids: str | Column, vocabulary_file: str) -> Column:
    """The text that a column of ids stands for, special tokens included; bytes that are no UTF-8 become U+FFFD."""
    tokens = vocabulary(vocabulary_file).token_bytes()  # goes to the tasks, which then need no vocabulary

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            parts = [_decode(lists.slice(i, SLICE_DOCUMENTS), tokens) for i in range(0, len(lists), SLICE_DOCUMENTS)]
            yield pa.concat_arrays([pa.array([], pa.string()), *parts])

    return decode(ids)


def round_trip_digests(docs: DataFrame, vocabulary_file: str, lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by commas) and ``decoded_sha256`` of each document.

    Texts are encoded and decoded in the same task, a few at a time, and only
    the digests leave it.
    """
    name = _share_lexicon(docs, vocabulary_file, lexicon_words)
    kind = pa.struct([("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())])
    digest = lambda text: hashlib.sha256(text.as_buffer()).hexdigest()

    @F.arrow_udf("struct<n_tokens long, ids_sha256 string, decoded_sha256 string>")
    def digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words, lexicon = vocabulary(vocabulary_file), mapped_lexicon(SparkFiles.get(name))
        tokens = words.token_bytes()
        numerals = pa.array(map(str, range(len(tokens))), pa.string())
        for texts in batches:
            made = [pa.array([], kind)]
            for part in in_slices(texts, SLICE_BYTES):
                ids = _encode(part, words, lexicon)
                written = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, numerals.take(ids.values)), ",")
                made.append(pa.StructArray.from_arrays([ids.value_lengths().cast(pa.int64()), pa.array(map(digest, written), pa.string()),
                                                        pa.array(map(digest, _decode(ids, tokens)), pa.string())], fields=list(kind)))
            yield pa.concat_arrays(made)

    return docs.select("doc_id", digests("text").alias("made")).select("doc_id", "made.*")
