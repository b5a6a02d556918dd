"""Document operators against brute force, exact round trips and held-out accuracy."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wellflow.llm import byte_bpe, licenses, packing, pii, simhash, suffix_dedup, toxicity
from wellflow.llm.queries import tokenizer_file

WORDS = ["ab", "the", "é", "lorem", "zz", "0", "x'y", "日本", "Q."]


def _texts(seed: int, n: int) -> list[str | None]:
    """Invented texts that share passages, with null, empty, blank, periodic and repeated ones."""
    rng = random.Random(seed)
    say = lambda k: " ".join(rng.choice(WORDS) for _ in range(k))
    shared = [say(40) for _ in range(5)]
    texts = [" ".join(rng.choice([rng.choice(shared)[rng.randint(0, 30):rng.randint(40, 110)], say(rng.randint(1, 30))])
                      for _ in range(rng.randint(0, 5))) for _ in range(n)]
    return [*texts, None, "", " \n ", "abc" * 60, "aaaa" * 200, texts[3], texts[3], say(4000)]


def _table(spark, texts):
    """Texts with some null and some repeated ids, and columns whose names the operators also use."""
    rows = [(None if i % 17 == 5 else i - i % 9 // 8, t, "en", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, component long")


def _smallest_reachable(ids, near):
    group = list(range(len(ids)))
    for _ in ids:
        new = [min(group[j] for j in np.flatnonzero(near[i])) for i in range(len(ids))]
        if new == group:
            break
        group = new
    return [min((ids[j] for j in range(len(ids)) if group[j] == g and ids[j] is not None), default=None) for g in group]


def test_fingerprint_follows_its_definition():
    for text in _texts(1, 40):
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
        shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(None if text is None else text.encode()) == want


def test_near_documents_match_all_pairs(spark):
    rng = random.Random(2)
    base = [[rng.choice("abcdefgh") * rng.randint(1, 4) for _ in range(300)] for _ in range(8)]
    texts = []
    for i in range(150):
        words = list(base[i % 8])
        for _ in range(rng.randint(0, 6)):
            words[rng.randrange(300)] = "new"
        texts.append(" ".join(words))
    table = _table(spark, [*texts, None, "", " "])
    found = simhash.near_duplicates(table).collect()
    prints = np.array([int(r.fingerprint, 16) for r in found], np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 4
    assert near.sum() > 300
    assert [r.component_id for r in found] == _smallest_reachable([r.doc_id for r in found], near)
    kept = simhash.drop_near_duplicates(table)
    assert kept.columns == table.columns
    assert kept.count() == len({r.component for r in found})


def test_split_cells_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK_ROWS", 7)
    prints = [(sum(1 << b for b in pair),) for pair in [(i, (i * 7) % 60) for i in range(60)]]
    links = simhash.fingerprint_links(spark.createDataFrame(prints, "fingerprint long")).collect()
    reached = {links[0].src}
    for _ in range(60):
        reached |= {b for a, b in [*links, *((r.dst, r.src) for r in links)] if a in reached}
    assert reached == {p for (p,) in prints}


def _without_repeats(texts, length):
    count = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if count[t[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        kept = bytes(x for x, g in zip(t, gone) if not g)
        yield len(t), sum(gone), len(bytes(gone).replace(b"\0", b" ").split()), hashlib.sha256(kept).hexdigest()


@pytest.mark.parametrize("bucket_bytes", [4_000_000, 60])
def test_repeated_passages_match_brute_force(spark, monkeypatch, bucket_bytes):
    monkeypatch.setattr(suffix_dedup.repeated_ranges, "__defaults__", (200, bucket_bytes))
    table = _table(spark, _texts(3, 150))
    rows = table.collect()
    want = Counter((r.doc_id, *x) for r, x in zip(rows, _without_repeats([(r.text or "").encode() for r in rows], 40)))
    assert Counter(map(tuple, suffix_dedup.repeat_digests(table, 40).collect())) == want
    cut = suffix_dedup.drop_repeats(table, 40)
    assert cut.columns == table.columns and cut.count() == len(rows)
    assert cut.where("text LIKE '%�%'").count() == 0


def test_packing_is_gapless_whole_and_tight(spark):
    path = tokenizer_file("word_bpe_49k.json")
    table = _table(spark, [*_texts(4, 200), "DON'T can't²", "İstanbul ΑΣ", "a\x1cb\x85c", "<|endoftext|> x", "é é"])
    made = packing.pack_documents(table, path, 64).toPandas()
    tokens = Tokenizer.from_file(path)
    want = Counter()
    for r in table.collect():
        ids = np.array([*tokens.encode(r.text or "", add_special_tokens=False).ids, 0], "<u4")
        for k in range(0, len(ids), 64):
            want[(str(r.doc_id), k // 64, k, len(ids[k:k + 64]), ids[k:k + 64].tobytes())] += 1
    ids = ["None" if i != i else str(int(i)) for i in made.doc_id]
    assert Counter(zip(ids, made.piece, made.start, made.length, map(bytes, made.ids))) == want
    for _, s in made.sort_values("offset").groupby("sequence_id"):
        assert s.length.sum() <= 64 and list(s.offset) == [0, *s.length.cumsum()[:-1]]
    assert made.sequence_id.nunique() <= 1.05 * made.length.sum() / 64 + 8


@pytest.mark.parametrize("chunk", [64, 700, 65_536])
def test_byte_bpe_equals_the_library_and_decodes_back(spark, chunk):
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    table = _table(spark, [*_texts(5, 120), " " * 900, "x" * 900 + "  y", ("a\n \n b" * 90)])
    vocabulary: tiktoken.Encoding = byte_bpe.encoding(path)
    coded = byte_bpe.encode_documents(table, path, chunk).withColumn("back", byte_bpe.decoded("ids", path)).collect()
    rows = table.collect()
    assert Counter((r.doc_id, tuple(r.ids)) for r in coded) == Counter((r.doc_id, tuple(vocabulary.encode_ordinary(r.text or ""))) for r in rows)
    assert Counter(bytes(r.back) for r in coded) == Counter((r.text or "").encode() for r in rows)


def test_base_spans_equal_the_plain_patterns():
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
    digits = lambda s: re.sub("[^0-9]", "", s)
    right = [lambda s: True, lambda s: all(int(p) <= 255 for p in s.split(".")),
             lambda s: 14 <= len(digits(s)) <= 19 and pii.luhn(digits(s)), lambda s: 10 <= len(digits(s)) <= 15]
    rng = random.Random(6)
    for _ in range(5000):
        text = "".join(rng.choice("a1.@@-+ 234(\n") for _ in range(60))  # random characters, no real data
        want = sorted(((*m.span(), k) for k, p in enumerate(patterns) for m in re.finditer(p, text) if right[k](m[0])), key=lambda s: (s[0], s[2]))
        assert pii.base_spans(text) == want


def test_the_trained_field_adds_other_spellings():
    # Numbers and addresses made up for the test, none of them in the training table.
    texts = ["please phone 646-555-0188 now", "ring (718) 555-0123 tonight", "order 1234567 of 2020", "version 3.1.4 is out", ""]
    found = [[(t[a:b], pii.KINDS[k], base) for a, b, k, base in s] for t, s in zip(texts, pii.find_spans(texts, pii.trained_field()))]
    assert found == [[("646-555-0188", "phone", False)], [("(718) 555-0123", "phone", False)], [], [], []]


def test_personal_data_is_counted_by_kind(spark):
    # Made up for the test.
    docs = spark.createDataFrame([(1, "Write to ann@example.org or bo@example.org from 10.0.0.1"), (2, None)], "doc_id long, text string")
    rows = {r.doc_id: r for r in pii.span_digests(docs).collect()}
    assert (rows[1].n_email, rows[1].n_ip, rows[1].n_card, rows[1].n_phone) == (2, 1, 0, 0)
    assert rows[1].spans == "email:9:24,email:28:42,ip:48:56" and rows[2].spans == "" and rows[2].n_email == 0


def test_personal_data_is_replaced(spark):
    # An address and a number made up for the test.
    table = spark.createDataFrame([("é mail ann@example.org or +1 (212) 555-0147",), (None,), ("",)], "text string")
    assert [r[0] for r in table.select(pii.redacted("text")).collect()] == ["é mail <email> or <phone>", None, ""]


def test_maximal_segments_match_brute_force():
    rng = np.random.default_rng(7)
    for _ in range(300):
        x = rng.integers(-4, 5, rng.integers(1, 14)).astype(float)
        x[x == 0] = -1

        def split(a, b):
            """The definition: the best segment, then the same on both sides of it."""
            best = max(((x[i:j].sum(), -(j - i), -i) for i in range(a, b) for j in range(i + 1, b + 1)), default=(0, 0, 0))
            if best[0] <= 0:
                return []
            i, j = -best[2], -best[2] - best[1]
            return [*split(a, i), best[0], *split(j, b)]
        assert sorted(s for *_, s in toxicity.maximal_segments(x)) == sorted(split(0, len(x)))


def test_texts_with_very_many_hits_take_linear_time():
    # Scores and phone numbers made up for the test. A search that looks back over all earlier hits would take minutes.
    x = np.tile([1.0, -2.0], 200_000)
    assert len(toxicity.maximal_segments(x)) == 200_000
    assert len(toxicity.maximal_segments(np.tile([2.0, -1.0], 200_000))) == 1
    text = "\n".join(["call (212) 555-0147 or +1 (212) 555-0147 now"] * 10_000)
    spans = pii.find_spans([text], pii.trained_field())[0]
    assert sum(base for *_, base in spans) == 10_000 and spans == sorted(spans, key=lambda s: (s[0], s[2]))
    assert all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))


def test_toxic_passages_are_stretches_of_the_text(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    docs = docs.union(docs.limit(5)).union(docs.where("doc_id = 1").withColumn("text", F.lit(None).cast("string")))
    made = toxicity.toxic_passages(docs, labels, 0.5).join(docs.distinct(), "doc_id").where("text IS NOT NULL").toPandas()
    rated = {r.doc_id for r in toxicity.score_documents(docs.where("text IS NOT NULL"), labels, 0.5).where("predicted = 1").collect()}
    assert len(made) and set(made.doc_id) == rated
    assert all(r.text[r.start_char:r.end_char] == r.passage and r.passage.strip() == r.passage != "" for r in made.itertuples())
    for _, own in made.groupby("doc_id"):
        own = own.sort_values("start_char")
        assert own.passage_no.tolist() == list(range(1, len(own) + 1)) and (own.end_char[:-1].values <= own.start_char[1:].values).all()


def test_toxicity_on_held_out_documents(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    scored = toxicity.score_documents(docs, labels).where("held_out").join(labels, "doc_id").toPandas()
    toxic, said = scored.toxic == 1, scored.predicted == 1
    assert (toxic & said).sum() / said.sum() > 0.95 and (toxic & said).sum() / toxic.sum() > 0.85


def test_license_notices(spark):
    lines = {"Licensed under CC BY-NC 4.0.": ["cc-by-nc"], "Released under the MIT License.": ["mit"],
             "This program is licensed under the Apache License, Version 2.0.": ["apache-2.0"],
             "He forgot his driving license at home.": [], "Nothing of the kind.": []}
    table = spark.createDataFrame([(i, f"Some text.\n{t}\nMore.") for i, t in enumerate(lines)] + [(9, None), (None, "")], "doc_id long, text string")
    found = {r.doc_id: r.families for r in licenses.scan_licenses(table).collect()}
    assert found == {**dict(enumerate(lines.values())), 9: [], None: []}


WRAPPED = {
    """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or""": ["gpl"],
    """This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either""": ["lgpl"],
    """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU Affero General Public License as published
by the Free Software Foundation, either version 3 of the License, or""": ["agpl"],
    """ * This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at http://mozilla.org/MPL/2.0/.""": ["mpl-2.0"],
    "Released under the MIT License.\nLicensed under CC BY 4.0.": ["cc-by", "mit"],
    "This Source Code Form is subject to\n\nsome rain. The Mozilla office": []}


def test_wrapped_license_notices(spark):
    table = spark.createDataFrame([(i, f"Some text.\n{t}\nMore.") for i, t in enumerate(WRAPPED)], "doc_id long, text string")
    found = {r.doc_id: r for r in licenses.scan_licenses(table).collect()}
    assert {i: r.families for i, r in found.items()} == dict(enumerate(WRAPPED.values()))
    assert [n.paragraph for n in found[4].notices] == ["Licensed under CC BY 4.0.", "Released under the MIT License."]


def test_license_notices_without_the_word(spark):
    lines = {"Released under CC BY 4.0.": ["cc-by"], "Available under CC BY-SA 4.0.": ["cc-by-sa"], "Distributed under GPL v3": ["gpl"]}
    table = spark.createDataFrame([(i, f"Some text.\n{t}\nMore.") for i, t in enumerate(lines)], "doc_id long, text string")
    assert {r.doc_id: r.families for r in licenses.scan_licenses(table).collect()} == dict(enumerate(lines.values()))


def test_license_fields_of_package_files(spark):
    lines = {'"license": "MIT"': ["mit"], "License: Apache-2.0": ["apache-2.0"], 'license = "BSD-3-Clause"': ["bsd"], "License: GPLv3": ["gpl"],
             "MIT licensed": ["mit"], "license: MPL-2.0": ["mpl-2.0"], "She has a license from MIT.": [], "License: ask the owner": []}
    table = spark.createDataFrame([(i, f"name: thing\n{line}\nauthors: some") for i, line in enumerate(lines)], "doc_id long, text string")
    found = {r.doc_id: r.families for r in licenses.scan_licenses(table).collect()}
    assert [found[i] for i in sorted(found)] == list(lines.values())


def test_limit_of_the_unknown_class_parts_right_from_wrong():
    assert licenses._best_limit([(0.9, True), (0.8, True), (0.5, False), (0.4, True)]) == 0.65
    assert licenses._best_limit([(0.9, False)]) == licenses._best_limit([]) == 1.0


def test_license_model_is_fitted_once(spark, monkeypatch):
    table, *rest = licenses.train(spark)
    monkeypatch.setattr(licenses, "LogisticRegression", None)
    again, *same = licenses.train(spark)
    assert same == rest and again.collect() == table.collect()


def test_every_known_license_notice_is_looked_at():
    assert all(re.search(licenses.CUES, t) for family, notices in licenses.NOTICES.items() if family != "unknown" for t in notices)
    assert not re.search(licenses.CUES, "Er kam mit dem Zug in die Stadt.")


def test_empty_and_odd_tables(spark):
    words, ranks = tokenizer_file("word_bpe_49k.json"), tokenizer_file("byte_bpe_50k.tiktoken")
    labels = spark.createDataFrame([(1, 1, 0), (2, 0, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    odd = _table(spark, _texts(8, 30))
    for table in (odd.where("false"), odd):
        n = table.count()
        for made in (simhash.near_duplicates(table), suffix_dedup.repeat_digests(table), licenses.scan_licenses(table),
                     byte_bpe.round_trip_digests(table, ranks), toxicity.score_documents(table, labels), pii.span_digests(table),
                     toxicity.drop_toxic(table, labels), packing.pack_documents(table, words).where(F.col("piece") == 0)):
            assert made.count() == n
        assert simhash.drop_near_duplicates(table).columns == table.columns


def test_pipeline_stages(spark, data_root):
    import corpus_pipeline
    folder = f"{data_root}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        made = stage(spark, docs, folder)
        assert made.columns == docs.columns, name
    summary = corpus_pipeline.stage_summary(spark, folder).orderBy("step").collect()
    assert [r.stage for r in summary] == ["documents", *[name for name, _ in corpus_pipeline.STAGES]]
    assert summary[0].documents == docs.count() and summary[-2].tokens == summary[-1].tokens
    assert all(a.documents >= b.documents for a, b in zip(summary, summary[1:]))
    packed = corpus_pipeline.run(spark, folder)
    assert packed.count() > 0 and os.path.exists(folder)
    assert packed.where("octet_length(ids) = 4 * length").count() == packed.count()


def test_stage_summary_encodes_only_texts_that_changed(spark, data_root, monkeypatch):
    import corpus_pipeline
    folder, encoded, pieces = f"{data_root}/odd", [], packing.token_pieces

    def counting(docs, *args):
        encoded.append(docs.count())
        return pieces(docs, *args)

    monkeypatch.setattr(packing, "token_pieces", counting)
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("same", lambda spark, docs, folder: docs.where("doc_id % 2 = 0")),
                                                    ("changed", lambda spark, docs, folder: docs.withColumn("text", F.expr("IF(doc_id % 4 = 0, text || ' x', text)")))])
    summary = corpus_pipeline.stage_summary(spark, folder).orderBy("step").collect()
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert encoded[:2] == [docs.count(), 0] and encoded[2] <= docs.where("doc_id % 4 = 0").count()
    for row, made in zip(summary, (docs, docs.where("doc_id % 2 = 0")), strict=False):
        assert row.tokens == pieces(made, tokenizer_file("word_bpe_49k.json")).agg(F.sum("length")).first()[0]
