"""Operators on the words of documents against brute force and the library they stand in for."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from wellflow.llm import lexicon_bpe, resampling, spelling
from wellflow.llm.queries import tokenizer_file

ODD = [None, "", " ", "  \n\n x", "x" * 3000, "don't  can'T I'll", "été ÀB’s “quoted” – 日本語 text", "a b　c\x1cd\x85e",
       "<|endoftext|> in <|endoftext|>", "12.5% of 3²", "\ttab\r\n", "֋ new ࢏ letters", "é 👍🏽 ok"]


def _sentences(seed: int, n: int, words: list[str]) -> list[str]:
    rng = random.Random(seed)
    return [rng.choice(["", " "]) + " ".join(rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=rng.randint(1, 60)))
            for _ in range(n)]


def _table(spark, texts):
    """Texts with null and repeated ids, and columns whose names the operators also use."""
    rows = [(None if i % 19 == 7 else i - i % 11 // 10, t, i, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n long, word string")


@pytest.mark.parametrize("lexicon_words", [0, 6, 1000])
def test_lexicon_encodes_as_the_library_does(spark, lexicon_words):
    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    table = _table(spark, [*_sentences(1, 150, ["the", "thing", "things", "sting", "été", "unbelievable", "x", "ing."]), *ODD, "twice", "twice"])
    coded = lexicon_bpe.encode_documents(table, path, lexicon_words).withColumn("back", lexicon_bpe.decoded("ids", path)).collect()
    want = [(r.doc_id, library.encode(r.text or "", add_special_tokens=False).ids) for r in table.collect()]
    assert Counter((r.doc_id, tuple(r.ids)) for r in coded) == Counter((i, tuple(ids)) for i, ids in want)
    back = [library.decode(ids, skip_special_tokens=False) for _, ids in want]
    assert Counter(r.back for r in coded) == Counter(back)
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert Counter(map(tuple, lexicon_bpe.round_trip_digests(table, path, lexicon_words).collect())) == Counter(
        (i, len(ids), sha(",".join(map(str, ids))), sha(text)) for (i, ids), text in zip(want, back))


def test_lexicon_shares_endings_and_knows_only_its_words():
    words = {w.encode(): [i, i + 1] for i, w in enumerate(["sting", "string", "thing", "things", "th", "été"])}
    lexicon = lexicon_bpe.Lexicon(pa.py_buffer(lexicon_bpe.compile_lexicon(words)))
    places = lexicon.places(pa.array(["things", "thin", "string", "", "été", "stings", "th", "x" * 99]))
    assert [lexicon.ids[p].as_py() if p >= 0 else None for p in places.tolist()] == [[3, 4], None, [1, 2], None, [5, 6], None, [4, 5], None]
    assert len(lexicon.ends) < len({w[:i] for w in words for i in range(len(w) + 1)})


def test_decoding_broken_bytes_and_no_rows(spark):
    path = tokenizer_file("byte_bpe_50k.json")
    ids = Tokenizer.from_file(path).encode("日本", add_special_tokens=False).ids
    rows = spark.createDataFrame([(ids[:1],), ([],)], "ids array<int>")
    assert [r[0] for r in rows.select(lexicon_bpe.decoded("ids", path)).collect()] == [Tokenizer.from_file(path).decode(ids[:1]), ""]
    assert lexicon_bpe.round_trip_digests(_table(spark, ["x"]).where("false"), path).count() == 0


def _runs(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [zlib.crc32(" ".join(words[i:i + k]).encode()) % 10000 for k in (1, 2, 3) for i in range(len(words) - k + 1)]


@pytest.mark.parametrize("slice_bytes", [40, 4_000_000])
def test_resampling_matches_brute_force(spark, monkeypatch, slice_bytes):
    monkeypatch.setattr(resampling.in_slices, "__defaults__", (slice_bytes,))
    texts = [*_sentences(2, 400, ["The", "a1", "été", "of-the", "Zebra", "x.", "rain", "old"]), *ODD]
    table, target = _table(spark, texts), spark.createDataFrame([(t,) for t in [*_sentences(3, 20, ["zebra", "rain", "the"]), None]], "text string")
    rows = table.collect()
    corpus, wanted = (Counter(b for r in part for b in _runs(r.text)[1]) for part in (rows, target.collect()))
    all_corpus, all_wanted = sum(corpus.values()), sum(wanted.values())
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (all_corpus + 10000) / ((corpus[b] + 1) * (all_wanted + 10000))))
    scored = []
    for r in rows:
        words, runs = _runs(r.text)
        h = int(hashlib.sha256(f"42:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, runs))
        scored.append((len(words) >= 20, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), r.doc_id, len(runs), weight))
    able = sorted((s for s in scored if s[0]), key=lambda s: (-s[1], s[2] is None, s[2] or 0))
    drawn = len(able) * 20 // 100
    want = Counter((s[2], s[3], s[4], s[1], i + 1 if i < drawn else None) for i, s in enumerate(able))
    want += Counter((s[2], s[3], s[4], s[1], None) for s in scored if not s[0])
    found = resampling.importance_ranks(table, target, 20).select("doc_id", "n_features", "weight", "score", "rank")
    assert Counter(map(tuple, found.collect())) == want
    kept = resampling.resample(table, target, 20)
    assert kept.columns == table.columns and {r.doc_id for r in kept.collect()} == {k[0] for k in want if k[4]}


def test_resampling_without_documents_or_targets(spark):
    table, none = _table(spark, ["some words"]), spark.createDataFrame([], "text string")
    assert resampling.importance_ranks(table.where("false"), table.select("text")).count() == 0
    assert resampling.importance_ranks(table, none).first()["weight"] < 0


def _near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("block_words,leaf_words", [(50_000, 16), (40, 2)])
def test_spelling_variants_match_brute_force(spark, monkeypatch, block_words, leaf_words):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block_words)
    monkeypatch.setattr(spelling, "LEAF_WORDS", leaf_words)
    rng = random.Random(4)
    base = ["receive", "believe", "separate", "aaaaaa", "Élanée", "tongues", "x" * 70, "abcabcabc" * 8]
    texts = []
    for _ in range(900):
        w = list(rng.choice(base[:rng.randint(1, 8)]))
        for _ in range(rng.choice([0, 0, 0, 1, 1, 2])):
            i = rng.randrange(len(w))
            w[i:i + rng.randint(0, 1)] = rng.choice(["", "e", "a", "x", "é"])
        texts.append(" ".join(["".join(w)] * rng.choice([1, 3, 30])) + ". 9")
    table = _table(spark, [*texts, *ODD])
    n = Counter(w for r in table.collect() for w in re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "")) if len(w) >= 6)
    n = {w: k for w, k in n.items() if k >= 5}
    near = {w: [v for v in n if v != w and _near(w, v)] for w in n}
    form = {w: best if near[w] and n[best := min(near[w], key=lambda v: (-n[v], v))] >= 5 * n[w] else None for w in n}

    def root(w):
        return root(form[w]) if form[w] else w
    want = {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}
    found = spelling.group_variants(table).collect()
    assert len(found) == len(n) > 60 and len({r.root for r in found}) < len(n)
    assert set(map(tuple, found)) == want


def test_words_one_edit_apart():
    rng = random.Random(5)
    for _ in range(20_000):
        a, b = ("".join(rng.choices("ab", k=rng.randint(0, 6))) for _ in range(2))
        assert spelling.one_edit_apart(a.encode(), b.encode()) == (a != b and _near(a, b))


def test_spelling_variants_of_an_empty_table(spark):
    assert spelling.group_variants(_table(spark, ["x"]).where("false")).count() == 0
