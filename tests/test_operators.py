"""Operators checked against brute-force versions on small invented inputs."""

from __future__ import annotations

import math

import pytest
import random
from collections import Counter

from pyspark.sql import functions as F

from wellflow.operators.components import connected_components
from wellflow.operators.latest import latest_per_key, merge_latest
from wellflow.operators.neighbors import EARTH_RADIUS_KM, k_nearest
from wellflow.operators.runs import number_runs


def _components(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_connected_components_match_union_find(spark):
    rng = random.Random(3)
    nodes = [f"n{i:03d}" for i in range(300)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(220)]
    # A long chain and a hub linked to many nodes, the two hard shapes.
    edges += [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(100, 160)]
    edges += [("n299", f"n{i:03d}") for i in range(200, 280)]
    e = spark.createDataFrame(edges, "src string, dst string")
    n = spark.createDataFrame([(x,) for x in nodes], "node string")
    got = {r.node: r.component for r in connected_components(e, n).collect()}
    assert got == _components(edges, nodes)


def _haversine(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dp, dl = p2 - p1, math.radians(b[1] - a[1])
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(min(1.0, h)))


def test_k_nearest_matches_brute_force(spark):
    rng = random.Random(5)
    pts = {}
    for i in range(150):
        pts[f"w{i:04d}"] = (44 + rng.random() * 5, -116 + rng.random() * 12)
    # A dense pad with repeated coordinates, and isolated far-away wells.
    for i in range(150, 170):
        pts[f"w{i:04d}"] = (47.5, -103.25)
    pts["w9000"] = (30.0, -90.0)
    pts["w9001"] = (60.0, -140.0)
    df = spark.createDataFrame([(k, v[0], v[1]) for k, v in pts.items()], "id string, lat double, lon double")
    got = {(r.id, r.rank): (r.neighbor_id, r.distance_km) for r in k_nearest(df, k=3).collect()}
    for a, pa in pts.items():
        ranked = sorted((_haversine(pa, pb), b) for b, pb in pts.items() if b != a)[:3]
        for rank, (d, b) in enumerate(ranked, start=1):
            nb, dist = got[(a, rank)]
            assert nb == b and abs(dist - d) < 1e-6


def test_k_nearest_across_the_180th_meridian(spark):
    rng = random.Random(3)
    pts = {f"w{i:03d}": (51 + rng.random(), (179.5 + rng.random() + 180) % 360 - 180) for i in range(80)}
    df = spark.createDataFrame([(k, *v) for k, v in pts.items()], "id string, lat double, lon double")
    got = {(r.id, r.rank): r.neighbor_id for r in k_nearest(df, k=2, cell_sizes=[0.1, 0.7, 20.0]).collect()}
    for a, pa in pts.items():
        ranked = sorted((_haversine(pa, pb), b) for b, pb in pts.items() if b != a)[:2]
        assert [got[(a, i)] for i in (1, 2)] == [b for _, b in ranked]


def test_k_nearest_with_a_dense_field(spark):
    from wellflow.operators.neighbors import cell_sizes_for
    rng = random.Random(9)
    # Invented wells: a dense field of distinct locations and a sparse spread around it.
    pts = {f"d{i:04d}": (47.0 + rng.random() * 0.02, -103.0 + rng.random() * 0.02) for i in range(250)}
    pts.update({f"s{i:04d}": (44 + rng.random() * 5, -110 + rng.random() * 10) for i in range(60)})
    df = spark.createDataFrame([(k, v[0], v[1]) for k, v in pts.items()], "id string, lat double, lon double")
    sizes = cell_sizes_for(df, 3)
    assert sizes[0] < sizes[1] / 4
    got = {(r.id, r.rank): r.neighbor_id for r in k_nearest(df, k=3).collect()}
    for a, pa in pts.items():
        ranked = sorted((_haversine(pa, pb), b) for b, pb in pts.items() if b != a)[:3]
        assert [got[(a, i)] for i in (1, 2, 3)] == [b for _, b in ranked]


def test_number_runs(spark):
    rows = [("L1", 1, "A"), ("L1", 2, "A"), ("L1", 5, "B"), ("L1", 7, "A"), ("L2", 1, None), ("L2", 2, None)]
    df = spark.createDataFrame(rows, "k string, t int, v string")
    got = sorted((r.k, r.t, r.run) for r in number_runs(df, ["k"], ["t"], "v").collect())
    assert got == [("L1", 1, 1), ("L1", 2, 1), ("L1", 5, 2), ("L1", 7, 3), ("L2", 1, 1), ("L2", 2, 1)]


def test_latest_per_key_ignores_arrival_order(spark):
    rows = [("k", "2016-01-01", "N", "5"), ("k", "2016-02-01", "Y", "7"), ("k", None, "Y", "9"),
            ("j", None, "N", "1"), ("j", None, "Y", "2")]
    df = spark.createDataFrame(rows, "key string, dt_mod string, amnd string, vol string")
    got = {r.key: r.vol for r in latest_per_key(df, ["key"], ["dt_mod", "amnd", "vol"]).collect()}
    assert got == {"k": "7", "j": "2"}
    shuffled = latest_per_key(df.repartition(3).orderBy(F.rand(1)), ["key"], ["dt_mod", "amnd", "vol"])
    assert {r.key: r.vol for r in shuffled.collect()} == got


def test_merge_latest_is_idempotent_and_order_free(spark, scratch_dir):
    rows = [(m, k, v, t) for m in ("2015-01-01", "2015-02-01") for k in ("a", "b") for v, t in
            ((1, "2016-01-01"), (2, "2017-01-01"))]
    schema = "month string, key string, vol long, dt_mod string"
    df = spark.createDataFrame(rows, schema)
    first, second = df.where("dt_mod < '2017'"), df.where("dt_mod >= '2017'")

    def run(path, batches):
        for b in batches:
            merge_latest(spark, b, path, ["key", "month"], ["dt_mod"], "month")
        return sorted(tuple(r) for r in spark.read.parquet(path).select("month", "key", "vol").collect())
    a = run(f"{scratch_dir}/a", [first, second])
    b = run(f"{scratch_dir}/b", [second, first, second])
    c = run(f"{scratch_dir}/c", [df])
    assert a == b == c
    assert all(v == 2 for _, _, v in a) and len(a) == 4


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_well_lease_unit_groups_match_union_find(spark, data_root, sample):
    import pandas as pd
    from wellflow.plans.montana import well_lease_unit_groups
    mt = pd.read_parquet(f"{data_root}/{sample}/mt_well_production.parquet", columns=["API_WELLNO", "Lease_Unit"])

    def ok(s):
        return s.notna() & (s.fillna("").str.strip() != "")
    wells = sorted(set(mt.loc[ok(mt.API_WELLNO), "API_WELLNO"]))
    pairs = mt[ok(mt.API_WELLNO) & ok(mt.Lease_Unit)].drop_duplicates()
    nodes = [f"1{w}" for w in wells] + [f"0{u}" for u in set(pairs.Lease_Unit)]
    comp = _components([(f"1{a}", f"0{b}") for a, b in pairs.itertuples(index=False)], nodes)
    sizes = Counter(comp[f"1{w}"] for w in wells)
    want = {w: (comp[f"1{w}"][1:] if comp[f"1{w}"].startswith("0") else None, sizes[comp[f"1{w}"]])
            for w in wells}
    got = {r.API_WELLNO: (r.group_id, r.group_wells) for r in well_lease_unit_groups(spark, f"{data_root}/{sample}").collect()}
    assert got == want
