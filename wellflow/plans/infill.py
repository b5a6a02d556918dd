"""What new wells do to the production of older wells nearby."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellflow.operators.neighbors import EARTH_RADIUS_KM, haversine_km
from wellflow.plans.production import load_well_month
from wellflow.plans.wells import build_well_index, well_locations
from wellflow.session import materialize

#: Months compared before and after a new well's start.
SPAN_MONTHS = 6


def _cube(side_km: float) -> list[Column]:
    """The cube of space that a position on the globe lies in. A straight line is never longer than
    the way over the ground, so points within a side's length lie in the same or touching cubes."""
    lat, lon = F.radians("lat"), F.radians("lon")
    x, y, z = F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)
    return [F.floor(v * EARTH_RADIUS_KM / side_km).alias(name) for v, name in ((x, "cx"), (y, "cy"), (z, "cz"))]


def near_pairs(wells: DataFrame, within_km: float) -> DataFrame:
    """Pairs of a new well and an older one at most ``within_km`` away that started ``SPAN_MONTHS`` or more earlier.

    ``wells`` holds ``api_no``, ``lat``, ``lon`` and ``start``, the first producing month.
    """
    placed = wells.select("*", *_cube(within_km * 1.001))
    near = F.array(*[F.lit(d) for d in (-1, 0, 1)])
    new = placed.select(F.col("api_no").alias("new_api_no"), F.col("lat").alias("new_lat"), F.col("lon").alias("new_lon"),
                        F.col("start").alias("start_month"), "cx", "cy", "cz")
    for c in ("cx", "cy", "cz"):
        new = new.withColumn("step", F.explode(near)).withColumn(c, F.col(c) + F.col("step")).drop("step")
    return (new.join(placed.withColumnRenamed("api_no", "old_api_no"), ["cx", "cy", "cz"])
            .where(F.col("start") <= F.add_months("start_month", -SPAN_MONTHS))
            .withColumn("distance_km", haversine_km("new_lat", "new_lon", "lat", "lon"))
            .where(F.col("distance_km") <= within_km)
            .select("new_api_no", "old_api_no", "distance_km", "start_month"))


def infill_impact(well_month: DataFrame, locations: DataFrame, within_km: float = 3.0) -> DataFrame:
    """Oil of older wells in the six months before and the six months from a new well's start nearby.

    Pairs count once the data covers all of the later months. ``change`` is
    null where the older well produced nothing before.
    """
    oil = well_month.select("api_no", "month", "oil_bbl")
    starts = oil.where("oil_bbl > 0").groupBy("api_no").agg(F.min("month").alias("start"))
    end = oil.select(F.max("month")).scalar()
    wells = starts.join(locations.withColumnRenamed("API_NO", "api_no"), "api_no")
    pairs = near_pairs(wells, within_km).where(F.add_months("start_month", SPAN_MONTHS - 1) <= end)
    months = oil.where("oil_bbl > 0").withColumnRenamed("api_no", "old_api_no")
    around = ((F.col("p.old_api_no") == F.col("m.old_api_no"))
              & (F.col("month") >= F.add_months("start_month", -SPAN_MONTHS)) & (F.col("month") < F.add_months("start_month", SPAN_MONTHS)))
    later = F.col("month") >= F.col("start_month")
    return (pairs.alias("p").join(months.alias("m"), around, "left")
            .groupBy("new_api_no", "p.old_api_no", "distance_km", "start_month")
            .agg(F.coalesce(F.sum(F.when(~later, F.col("oil_bbl"))), F.lit(0)).alias("oil_before_bbl"),
                 F.coalesce(F.sum(F.when(later, F.col("oil_bbl"))), F.lit(0)).alias("oil_after_bbl"))
            .withColumn("change", F.try_divide(F.col("oil_after_bbl").cast("double"), F.col("oil_before_bbl").cast("double")) - 1))


def infill_well_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """What happens to the oil of older wells when a new well starts within three kilometres."""
    well_month = materialize(load_well_month(spark, data_dir), "infill_months")
    return infill_impact(well_month, well_locations(build_well_index(spark, data_dir)))
