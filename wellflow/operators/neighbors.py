"""Exact k nearest neighbours on the sphere with a multi-resolution grid.

Points are hashed to square latitude/longitude cells. Each round compares
every unresolved point with the points of its 3x3 block of cells and keeps
its k nearest candidates. A point is resolved when it has k candidates and
the k-th lies strictly closer than the nearest edge of the block, because no
point outside the block can then be nearer. Columns of cells close around the
globe, so wells on both sides of the 180th meridian meet. Unresolved points go
to the next round with wider cells. What is left after the widest cells has
fewer than k others within hundreds of kilometres, so there are only a handful
of such points however many there are in all; they are compared with all
points, dealt evenly over the tasks, and the answer is always exact. The
widths come from the points' density (a narrower first round when some cell is
much denser than average).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellflow.session import materialize

EARTH_RADIUS_KM = 6371.0088
GROWTH = 4.0
MIN_CELL = 0.001


def haversine_km(lat1, lon1, lat2, lon2, radius: float = EARTH_RADIUS_KM):
    """Great-circle distance in km between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return 2 * radius * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def _columns(cell: float) -> int:
    """How many columns of cells, at least ``cell`` wide, go around the globe."""
    return max(1, int(360.0 / cell))


def _cell(lat, lon, cell: float):
    """Row and column of a point's cell; columns are counted from the 180th meridian and not yet wrapped."""
    return F.floor(lat / cell), F.floor((lon + 180.0) / (360.0 / _columns(cell)))


def _safe_radius_km(lat, lon, cell: float, radius: float):
    """Distance from a point to the nearest edge of the 3x3 block around its cell."""
    cy, cx = _cell(lat, lon, cell)
    width = 360.0 / _columns(cell)
    north = ((cy + 2) * cell - lat)
    south = (lat - (cy - 1) * cell)
    east = ((cx + 2) * width - (lon + 180.0))
    west = ((lon + 180.0) - (cx - 1) * width)
    ns_km = F.radians(F.least(north, south)) * radius
    # Shortest distance to a meridian at longitude offset d: R * asin(cos(lat) * sin(d)).
    d = F.least(F.least(east, west), F.lit(90.0))
    ew_km = F.asin(F.cos(F.radians(lat)) * F.sin(F.radians(d))) * radius
    return F.least(ns_km, ew_km)


def cell_sizes_for(pts: DataFrame, k: int) -> list[float]:
    """Cell widths for the rounds, from the points' density.

    The average width gives 4k points per 3x3 block at the average density.
    When the densest such cell holds more, the first round uses a width
    shrunk by the square root of that excess, so a packed field is searched
    with small cells; the next round goes straight back to the average width
    and later ones grow four times each. Two aggregates over the points; only
    numbers come back.
    """
    st = pts.agg(F.count(F.lit(1)).alias("n"), F.min("lat").alias("a"), F.max("lat").alias("b"),
                 F.min("lon").alias("c"), F.max("lon").alias("d")).first()
    if not st["n"]:
        return [1.0]
    area = max((st["b"] - st["a"]) * (st["d"] - st["c"]), MIN_CELL ** 2)
    avg = max(MIN_CELL, (area * 4.0 * k / (9.0 * st["n"])) ** 0.5)
    densest = (pts.groupBy(F.floor(F.col("lat") / avg), F.floor(F.col("lon") / avg))
               .agg(F.count(F.lit(1)).alias("m")).agg(F.max("m")).first()[0])
    target = 4.0 * k
    sizes = []
    if densest and densest > target:
        sizes.append(max(MIN_CELL, avg * (target / densest) ** 0.5))
    c = avg
    while c < 90.0:
        sizes.append(c)
        c *= GROWTH
    return sizes


def k_nearest(points: DataFrame, k: int = 3, id_col: str = "id", lat_col: str = "lat",
              lon_col: str = "lon", cell_sizes=None, radius: float = EARTH_RADIUS_KM) -> DataFrame:
    """For each point, its ``k`` nearest other points; ties go to the smaller id.

    ``points`` holds one row per id. Returns ``(id, rank, neighbor_id,
    distance_km)`` with ranks 1..k (fewer when fewer other points exist).
    """
    # Every round reads the points again, so they are materialised once.
    pts = materialize(points.select(F.col(id_col).alias("id"), F.col(lat_col).cast("double").alias("lat"),
                                    F.col(lon_col).cast("double").alias("lon")), "knn_points")
    # Wells on one pad share coordinates. For a location holding more than k
    # points, each point's k nearest are the location's smallest other ids at
    # distance 0; and no query can use more than the k smallest ids of any one
    # location. Both come from a per-location top-(k+1), which Spark limits per
    # input partition before the shuffle, so a crowded pad costs linear work.
    by_loc = Window.partitionBy("lat", "lon").orderBy("id")
    top_loc = pts.withColumn("loc_rank", F.row_number().over(by_loc)).where(F.col("loc_rank") <= k + 1)
    crowded = materialize(top_loc.where(F.col("loc_rank") == k + 1).select("lat", "lon"), "knn_crowded")
    co_located = (pts.join(crowded, ["lat", "lon"], "left_semi").alias("q")
                  .join(top_loc.alias("n"), ["lat", "lon"])
                  .where(F.col("q.id") != F.col("n.id"))
                  .select(F.col("q.id").alias("id"), F.col("n.id").alias("neighbor_id"),
                          F.lit(0.0).alias("distance_km")))
    near = (co_located.withColumn("rank", F.row_number().over(
        Window.partitionBy("id").orderBy("neighbor_id"))).where(F.col("rank") <= k))
    results = [near.select("id", "rank", "neighbor_id", "distance_km")]
    pending = pts.join(crowded, ["lat", "lon"], "left_anti")
    data_pts = materialize(top_loc.where(F.col("loc_rank") <= k).drop("loc_rank"), "knn_data")
    offsets = F.array(*[F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx"))
                        for dy in (-1, 0, 1) for dx in (-1, 0, 1)])
    if cell_sizes is None:
        cell_sizes = cell_sizes_for(data_pts, k)
    parts = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    asking = [F.col("id").alias("qid"), F.col("lat").alias("qlat"), F.col("lon").alias("qlon")]
    for cell in [*cell_sizes, None]:
        last = cell is None
        if last:  # the few isolated points meet every part of the data
            query = pending.select(*asking, F.lit(0).alias("cy"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("cx"))
            row, column = F.lit(0), F.pmod(F.xxhash64("id"), F.lit(parts))
        else:
            around = F.lit(_columns(cell))
            row, column = _cell(F.col("qlat"), F.col("qlon"), cell)
            query = (pending.select(*asking, F.explode(offsets).alias("o"))
                     .select("qid", "qlat", "qlon", (row + F.col("o.dy")).alias("cy"), F.pmod(column + F.col("o.dx"), around).alias("cx")))
            row, column = _cell(F.col("lat"), F.col("lon"), cell)
            column = F.pmod(column, around)
        data = data_pts.select(row.alias("cy"), column.alias("cx"), "id", "lat", "lon")
        pairs = (query.join(data, ["cy", "cx"])
                 .where(F.col("qid") != F.col("id"))
                 .select("qid", "qlat", "qlon", F.col("id").alias("neighbor_id"),
                         haversine_km("qlat", "qlon", "lat", "lon", radius).alias("distance_km")))
        w = Window.partitionBy("qid").orderBy("distance_km", "neighbor_id")
        top = (pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
               .withColumn("kth", F.max("distance_km").over(Window.partitionBy("qid")))
               .withColumn("found", F.count(F.lit(1)).over(Window.partitionBy("qid"))))
        if last:
            results.append(top.select(F.col("qid").alias("id"), "rank", "neighbor_id", "distance_km"))
            break
        safe = _safe_radius_km(F.col("qlat"), F.col("qlon"), cell, radius)
        top = materialize(top.withColumn("resolved", (F.col("found") >= k) & (F.col("kth") < safe)), "knn_round")
        results.append(top.where("resolved").select(F.col("qid").alias("id"), "rank", "neighbor_id",
                                                     "distance_km"))
        resolved_ids = top.where("resolved").select(F.col("qid").alias("id")).distinct()
        pending = materialize(pending.join(resolved_ids, "id", "left_anti"), "knn_pending")
        if pending.isEmpty():
            break
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out.select(F.col("id").alias(id_col), F.col("rank").cast("int").alias("rank"),
                      "neighbor_id", "distance_km")

