"""Merging danger alerts that are close in time and place into incidents.

Time is cut into slots as long as two linked alerts may be apart, and the
earth into cells so small that any two places in one are close enough.  Alerts
of one user and slot, or of one cell and slot, are then linked without looking
at pairs.  Only places in different cells or slots are compared, each of them
once however many alerts it has, and only with cells within reach.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shockwatch.functions.times import MICROS_PER_SECOND
from shockwatch.operators.components import connected_components

EARTH_RADIUS = 6_371_008.8
LINK_SECONDS = 300
LINK_METRES = 200.0


def distance(a: Column, b: Column) -> Column:
    """Metres along the great circle between two structs of ``lat`` and ``lon``."""
    half_lat, half_lon = (F.sin(F.radians(b[name] - a[name]) / 2) for name in ("lat", "lon"))
    h = half_lat * half_lat + F.cos(F.radians(a["lat"])) * F.cos(F.radians(b["lat"])) * half_lon * half_lon
    return 2 * EARTH_RADIUS * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


class Cells:
    """Cells of latitude bands in which no two places are more than ``reach`` metres apart."""

    def __init__(self, reach: float):
        self.angle = reach / EARTH_RADIUS
        self.height = math.degrees(self.angle) * 0.7  # two sides of this length span less than the reach

    def band(self, lat: Column) -> Column:
        return F.floor(lat / self.height)

    def count(self, band: Column) -> Column:
        """Cells around the earth in a band, by its edge nearer to the equator."""
        edge = F.radians(F.greatest(F.lit(0.0), F.abs(band + 0.5) - 0.5) * self.height)
        return F.greatest(F.lit(1), F.ceil(360 * F.cos(edge) / self.height))

    def column(self, lon: Column, band: Column) -> Column:
        """Number of a longitude's cell in the band; beyond 180 degrees it goes on counting."""
        return F.floor((lon + 180) / 360 * self.count(band))

    def within_reach(self, places: DataFrame) -> DataFrame:
        """Places with every ``band`` and ``cell`` that may hold another place within reach."""
        bands = F.sequence(self.band(F.col("lat") - self.height * 1.5), self.band(F.col("lat") + self.height * 1.5))
        # The widest difference in longitude lies off the place's own latitude; over a pole it is all of it.
        wide = F.lit(math.sin(self.angle * 1.001)) / F.cos(F.radians("lat"))
        span = F.when(wide.between(0, 1), F.degrees(F.asin(F.least(wide, F.lit(1.0))))).otherwise(180.0)
        first, last = self.column(F.col("lon") - span, F.col("band")), self.column(F.col("lon") + span, F.col("band"))
        cells = F.sequence(first, F.least(last, first + self.count(F.col("band")) - 1))
        return places.withColumn("band", F.explode(bands)).withColumn("cell", F.explode(cells)).withColumn(
            "cell", F.pmod("cell", self.count(F.col("band"))))


def _within(earlier: Column, later: Column, seconds: int) -> Column:
    return F.unix_micros(later) - F.unix_micros(earlier) <= seconds * MICROS_PER_SECOND


def alert_links(alerts: DataFrame, seconds: int = LINK_SECONDS, metres: float = LINK_METRES) -> DataFrame:
    """Links (a, b) that connect the groups of one user and slot (``user_group``) as the alerts in them are connected."""
    grid = Cells(metres)
    placed = grouped(alerts, seconds).where("lat IS NOT NULL AND lon IS NOT NULL").withColumn("band", grid.band(F.col("lat")))
    placed = placed.withColumn("cell", F.pmod(grid.column(F.col("lon"), F.col("band")), grid.count(F.col("band"))))
    cell_group = F.concat_ws("/", F.lit("cell"), "slot", "band", "cell")
    members = placed.select(F.col("user_group").alias("a"), cell_group.alias("b"))

    times = (F.min("time").alias("first"), F.max("time").alias("last"))
    spans = grouped(alerts, seconds).groupBy("userid", "slot", "user_group").agg(*times)
    following = spans.select("userid", (F.col("slot") - 1).alias("slot"), F.col("user_group").alias("b"), F.col("first").alias("_next"))
    users = spans.join(following, ["userid", "slot"]).where(_within(F.col("last"), F.col("_next"), seconds)).select(
        F.col("user_group").alias("a"), "b")

    places = placed.groupBy("slot", "band", "cell", "lat", "lon").agg(*times).withColumn("group", cell_group)
    # Each place looks for others in its own slot and the next one.
    looking = grid.within_reach(places.select("slot", "lat", "lon", "last", F.col("group").alias("a"))).withColumn(
        "_from", F.col("slot")).withColumn("slot", F.explode(F.array("slot", F.col("slot") + 1)))
    found = places.select("slot", "band", "cell", F.struct("lat", "lon").alias("_place"), "first", F.col("group").alias("b"))
    near = (
        looking.join(found, ["slot", "band", "cell"]).where("a != b")
        .where((F.col("slot") == F.col("_from")) | _within(F.col("last"), F.col("first"), seconds))
        .where(distance(F.struct("lat", "lon"), F.col("_place")) <= metres).select("a", "b")
    )
    return members.unionByName(users).unionByName(near).distinct()


def grouped(alerts: DataFrame, seconds: int = LINK_SECONDS) -> DataFrame:
    """Alerts with their time ``slot`` and the ``user_group`` of all alerts of their user in it."""
    slot = F.floor(F.unix_micros("time") / (seconds * MICROS_PER_SECOND))
    return alerts.withColumn("slot", slot).withColumn("user_group", F.concat_ws("/", F.lit("user"), "slot", "userid"))


def find_incidents(alerts: DataFrame, save: Callable[[DataFrame, str], DataFrame], seconds: int = LINK_SECONDS,
                   metres: float = LINK_METRES) -> DataFrame:
    """One row per set of alerts connected by links, directly or through others.

    Alerts (userid, time, lat, lon, fix_time) are linked when they are at most
    ``seconds`` apart and have the same user or lie at most ``metres`` apart.
    An incident is named by its earliest alert and placed where its newest
    position is; it has no place if none of its alerts has one.
    """
    roots = connected_components(alert_links(alerts, seconds, metres), save)
    newest = F.when(F.col("lat").isNotNull(), F.struct("fix_time", -F.col("userid")))
    return (
        grouped(alerts, seconds).join(roots, F.col("user_group") == F.col("node"), "left")
        .groupBy(F.coalesce("root", "user_group").alias("_incident"))
        .agg(F.min(F.struct("time", "userid")).alias("_first"), F.max("time").alias("end_time"), F.count(F.lit(1)).alias("alerts"),
             F.count_distinct("userid").alias("users"), F.max_by(F.struct("lat", "lon"), newest).alias("_place"))
        .select("_first.userid", F.col("_first.time").alias("start_time"), "end_time", "alerts", "users", "_place.lat", "_place.lon")
    )
