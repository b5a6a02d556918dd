"""Embedding operators against brute force, and dialogues rendered by speaker."""

from __future__ import annotations

import numpy as np
import pytest

from wellflow.llm import chat, kmeans_tree, lattice


def _embeddings(spark, seed: int = 1):
    """Random vectors with groups of near ones, equal ones, and some without a direction."""
    rng = np.random.default_rng(seed)
    far = rng.standard_normal((300, 32))
    near = np.repeat(far[:6], 25, axis=0) + rng.standard_normal((150, 32)) * 0.12
    vectors = [*far.tolist(), *near.tolist(), *([far[7].tolist()] * 20), None, [], [0.0] * 32, [float("nan")] * 32, [None] * 32]
    return spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, component int")


def _usable(table):
    rows = [(r.vec_id, r.embedding) for r in table.collect()]
    rows = [(i, v) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)]
    return np.array([i for i, _ in rows]), np.array([v for _, v in rows], float)


def test_e8_decoding_finds_the_nearest_point():
    x = np.random.default_rng(3).normal(0, 2, (500, 8))
    point = lattice.nearest_e8(x)
    assert np.all(np.ptp(point * 2 % 2, axis=1) == 0)
    assert np.all(point.sum(axis=1) % 2 == 0)
    own = ((x - point) ** 2).sum(axis=1)
    others = ((x[:, None] - point[:, None] - lattice.ROOTS[None]) ** 2).sum(axis=2).min(axis=1)
    assert np.all(own <= others + 1e-9)


@pytest.mark.parametrize("block", [4000, 30])
def test_near_vectors_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(lattice, "BLOCK_ROWS", block)
    table = _embeddings(spark)
    ids, x = _usable(table)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    found = {r.vec_id: r for r in lattice.near_vectors(table).collect()}
    assert len(found) == table.count()
    group = ids.copy()
    for _ in range(20):
        group = np.array([group[row].min() for row in near])
    wrong = sum((found[i].n_links, found[i].component_id) != (n - 1, g) for i, n, g in zip(ids.tolist(), near.sum(axis=1), group))
    assert near.sum() > 2000 and wrong == 0
    assert all(found[i].n_links == 0 and found[i].kept for i in set(found) - set(ids.tolist()))


def test_nearest_vectors_reach_recall_with_exact_scores(spark, data_root):
    for table, k in ((spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet"), 10), (_embeddings(spark), 4)):
        ids, x = _usable(table)
        found = kmeans_tree.nearest(table, "vec_id % 20 = 0", k).collect()
        place = {i: p for p, i in enumerate(ids.tolist())}
        hits = total = 0
        for q in {r.query_id for r in found}:
            own = sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)
            far = np.sqrt(((x - x[place[q]]) ** 2).sum(axis=1))
            true = [i for _, i in sorted(zip(far.tolist(), ids.tolist())) if i != q][:k]
            assert [r.rank for r in own] == list(range(1, k + 1))
            assert np.allclose([r.score for r in own], [far[place[r.vec_id]] for r in own], atol=1e-12)
            assert [(r.score, r.vec_id) for r in own] == sorted((r.score, r.vec_id) for r in own)
            hits, total = hits + len(set(true) & {r.vec_id for r in own}), total + k
        assert hits / total >= 0.9


def test_repeated_rows_and_other_lengths_give_different_neighbours(spark):
    rng = np.random.default_rng(8)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.standard_normal((60, 4)))]
    rows += rows[:30] * 12 + [(100 + i, v.tolist()) for i, v in enumerate(rng.standard_normal((5, 3)))]
    found = kmeans_tree.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id % 20 = 0", 10).toPandas()
    near = found.sort_values("rank").groupby("query_id")["vec_id"].agg(list).to_dict()
    x = np.array([v for _, v in rows[:60]])
    want = {q: [i for i in np.argsort(np.linalg.norm(x - x[q], axis=1), kind="stable").tolist() if i != q][:10] for q in (0, 20, 40)}
    assert {q: near[q] for q in want} == want and sorted(near[100]) == [101, 102, 103, 104]


def test_queries_far_from_small_leaves_still_find_enough(spark, monkeypatch):
    monkeypatch.setattr(kmeans_tree, "LEAF_ROWS", 2)
    monkeypatch.setattr(kmeans_tree.grow, "__defaults__", (12, 2))
    monkeypatch.setattr(kmeans_tree, "calibrate", lambda tree, *_: tree)  # one leaf each
    table = _embeddings(spark)
    found = kmeans_tree.nearest(table, "vec_id % 20 = 0", 10).groupBy("query_id").count().collect()
    assert len(found) > 20 and {r["count"] for r in found} == {10}


def test_empty_embeddings(spark):
    none = _embeddings(spark).where("false")
    assert lattice.near_vectors(none).count() == 0 and kmeans_tree.nearest(none, "true").count() == 0


def test_each_speaker_becomes_the_assistant(spark):
    # A conversation made up for the test.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi é"), (1, 2, "bob", "Hello"), (1, 3, "ann", "Bye"), (1, 3, "ann", "Bye"),
             (2, 0, None, None), (None, None, "eve", "x"), (3, 0, "system", "alone")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    made = {(r.conv_id, r.speaker): r for r in chat.rotate_speakers(table).collect()}
    assert set(made) == {(1, "ann"), (1, "bob"), (2, "unknown"), (None, "eve")}
    ann = made[1, "ann"]
    assert ann.text == ("<|system|>\nBe kind.<|end|>\n<|assistant|>\nHi é<|end|>\n<|user name=bob|>\nHello<|end|>\n"
                        "<|assistant|>\nBye<|end|>\n")
    assert [ann.text[m.start:m.end] for m in ann["mask"]] == ["Hi é<|end|>", "Bye<|end|>"]
    assert [made[1, "bob"].text[m.start:m.end] for m in made[1, "bob"]["mask"]] == ["Hello<|end|>"]
    assert chat.rotate_speakers(table.where("false")).count() == 0


def test_parts_of_a_long_dialogue_know_all_speakers_and_system_messages(spark):
    # A conversation made up for the test; bob is silent in the second part, and nobody speaks in the third.
    turns = [(0, "system", "Be kind."), (1, "ann", "Hi"), (2, "bob", "Hello"), (3, "ann", "So"), (4, "ann", "Bye"), (6, "system", "End.")]
    for conv in (1, None):
        table = spark.createDataFrame([(conv, *t) for t in turns], "conv_id long, turn long, role string, text string")
        made = {(r.part, r.speaker): r for r in chat.rotate_speakers(table, part_turns=3).collect()}
        assert set(made) == {(p, s) for p in range(3) for s in ("ann", "bob")}
        bob = made[1, "bob"]
        assert bob.text == "<|system|>\nBe kind.<|end|>\n<|user name=ann|>\nSo<|end|>\n<|user name=ann|>\nBye<|end|>\n"
        assert (bob.n_messages, bob["mask"]) == (3, [])
        assert made[2, "ann"].text == "<|system|>\nBe kind.<|end|>\n<|system|>\nEnd.<|end|>\n"
