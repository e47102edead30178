"""Strata polygons, projection metadata, point-in-polygon and grids.

Stratum assignment is an equi-join on a coarse cell index.  A cell lists the
polygons that reach into it, each with only those edges that pass through the
cell and a summary of the edges to its right, which a ray cast in that
direction crosses wherever in the cell it begins.  Each point looks up its one
cell and is tested in the same row (even-odd ray casting plus an on-edge
test).  No point is ever paired with every polygon, the work per point does not
depend on how detailed the layer is elsewhere, and the index grows with the
length of the borders.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trawlspark import defaults
from trawlspark.functions.projection import AlbersProjection
from trawlspark.operators.dimensions import checked_broadcast, checked_rows

# Number of cells per side of the lookup grid laid over the strata box.
CELLS_PER_SIDE = 64


# -- polygons ------------------------------------------------------------------------
def strata_polygons(vertices: DataFrame) -> DataFrame:
    """One row per polygon: its rings (outer first, then holes) and bounding box."""
    rings = (vertices.groupBy("polygon_order", "ring")
             .agg(F.min("stratum").alias("stratum"),
                  F.array_sort(F.collect_list(F.struct("vertex", "x", "y"))).alias("pts"),
                  F.min("x").alias("min_x"), F.max("x").alias("max_x"),
                  F.min("y").alias("min_y"), F.max("y").alias("max_y")))
    rings = rings.withColumn(
        "pts", F.transform("pts", lambda p: F.named_struct(F.lit("x"), p["x"], F.lit("y"), p["y"])))
    poly = (rings.groupBy("polygon_order")
            .agg(F.min("stratum").alias("stratum"),
                 F.array_sort(F.collect_list(F.struct("ring", "pts"))).alias("_rings"),
                 F.min("min_x").alias("min_x"), F.max("max_x").alias("max_x"),
                 F.min("min_y").alias("min_y"), F.max("max_y").alias("max_y")))
    return poly.select("polygon_order", "stratum",
                       F.transform("_rings", lambda r: r["pts"]).alias("rings"),
                       "min_x", "max_x", "min_y", "max_y")


def ring_edges(polygons: DataFrame) -> DataFrame:
    """One row per edge ``(x1, y1, x2, y2)`` of the closed rings; ``x0`` is where the edge before it begins."""
    pts, last = F.col("pts"), F.size("pts") - 1
    rings = polygons.select("polygon_order", "stratum", F.posexplode("rings").alias("ring", "pts")).where(last > 0)
    edges = F.transform(F.sequence(F.lit(1), last), lambda i: F.struct(
        pts[F.when(i == 1, last - 1).otherwise(i - 2)]["x"].alias("x0"),
        pts[i - 1]["x"].alias("x1"), pts[i - 1]["y"].alias("y1"), pts[i]["x"].alias("x2"), pts[i]["y"].alias("y2")))
    return rings.select("polygon_order", "stratum", "ring", F.inline(edges))


def _on_edge(e: Column, px: Column, py: Column) -> Column:
    cross = (e["x2"] - e["x1"]) * (py - e["y1"]) - (e["y2"] - e["y1"]) * (px - e["x1"])
    return ((cross == 0)
            & (px >= F.least(e["x1"], e["x2"])) & (px <= F.greatest(e["x1"], e["x2"]))
            & (py >= F.least(e["y1"], e["y2"])) & (py <= F.greatest(e["y1"], e["y2"])))


def _crosses(e: Column, px: Column, py: Column) -> Column:
    straddles = (e["y1"] > py) != (e["y2"] > py)
    x_at = (e["x2"] - e["x1"]) * (py - e["y1"]) / (e["y2"] - e["y1"]) + e["x1"]
    return straddles & (px < x_at)


def _ring_inside(ring: Column, px: Column, py: Column) -> Column:
    crossings = (ring["right"] + F.size(F.filter(ring["turns"], lambda y: y > py))
                 + F.size(F.filter(ring["edges"], lambda e: _crosses(e, px, py))))
    return (crossings % 2) == 1


def _ring_touches(ring: Column, px: Column, py: Column) -> Column:
    return F.exists(ring["edges"], lambda e: _on_edge(e, px, py))


def polygon_covers(rings: Column, px: Column, py: Column) -> Column:
    """True when the point is inside or on the outer ring (number 0) and not strictly inside a hole."""
    in_outer = F.exists(rings, lambda r: (r["ring"] == 0) & (_ring_touches(r, px, py) | _ring_inside(r, px, py)))
    in_hole = F.exists(rings, lambda r: (r["ring"] > 0) & _ring_inside(r, px, py) & ~_ring_touches(r, px, py))
    return in_outer & ~in_hole


def _grid_frame(polygons: DataFrame) -> DataFrame:
    """One-row frame with the lookup grid origin and cell size."""
    return polygons.agg(F.min("min_x").alias("gx0"), F.min("min_y").alias("gy0"),
                        F.max("max_x").alias("gx1"), F.max("max_y").alias("gy1"))


def polygon_cells(polygons: DataFrame, grid: tuple[float, float, float]) -> DataFrame:
    """Polygons that reach into each lookup cell, ordered by ``polygon_order``.

    A ring has ``edges`` whose bounding box meets the cell.  Of the edges
    further right, a ray from height ``y`` crosses ``right`` plus as many as
    there are ``turns`` above ``y``, give or take an even number: corners between
    two such edges cancel out, so few are left.
    """
    x0, y0, size = grid

    def column(x):
        return F.floor((x - F.lit(x0)) / F.lit(size)).cast("int")

    def row(y):
        return F.floor((y - F.lit(y0)) / F.lit(size)).cast("int")

    def cells(first, last):
        return F.explode(F.sequence(first, last)).alias("cx")

    ring = ["polygon_order", "stratum", "ring"]
    edges = ring_edges(polygons).select(
        *ring, F.struct("x1", "y1", "x2", "y2").alias("edge"), column(F.least("x1", "x2")).alias("first"),
        column(F.greatest("x1", "x2")).alias("last"), column(F.least("x0", "x1")).alias("first_before"),
        row(F.least("y1", "y2")).alias("bottom"), row(F.greatest("y1", "y2")).alias("top"), row(F.col("y1")).alias("corner"))
    in_rows = edges.withColumn("cy", F.explode(F.sequence("bottom", "top")))
    passing = in_rows.select(*ring, "cy", cells(F.col("first"), F.col("last")), "edge")
    leaving = F.collect_list(F.when(F.col("top") > F.col("cy"), F.col("first")))
    reached = in_rows.groupBy(*ring, "cy").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), leaving.alias("leaving")).select(
        *ring, "cy", cells(F.col("first"), F.col("last")), "leaving").select(
        *ring, "cy", "cx", (F.size(F.filter("leaving", lambda c: c > F.col("cx"))) % 2).alias("right"))
    turns = edges.where("first != first_before").select(
        *ring, F.col("corner").alias("cy"),
        cells(F.least("first", "first_before"), F.greatest("first", "first_before") - 1), F.col("edge.y1").alias("turn"))
    rings = (reached.unionByName(passing, allowMissingColumns=True).unionByName(turns, allowMissingColumns=True)
             .groupBy("cx", "cy", *ring)
             .agg(F.max("right").alias("right"), F.collect_list("turn").alias("turns"), F.collect_list("edge").alias("edges"))
             .where((F.col("right") > 0) | (F.size("turns") > 0) | (F.size("edges") > 0)))
    inside = rings.groupBy("cx", "cy", "polygon_order", "stratum").agg(
        F.collect_list(F.struct("ring", "right", "turns", "edges")).alias("rings"), F.min("ring").alias("outer"))
    return inside.where("outer = 0").groupBy("cx", "cy").agg(
        F.array_sort(F.collect_list(F.struct("polygon_order", "stratum", "rings"))).alias("candidates"))


class StrataIndex:
    """Point-in-polygon lookup for a fixed stratum layer."""

    def __init__(self, vertices: DataFrame, cells_per_side: int = CELLS_PER_SIDE):
        self.vertices = vertices
        self.polygons = strata_polygons(vertices)
        box = checked_rows(_grid_frame(self.polygons), "strata bounding box", 1)[0]
        if box["gx0"] is None:
            self.grid = (0.0, 0.0, 1.0)
        else:
            span = max(box["gx1"] - box["gx0"], box["gy1"] - box["gy0"], 1e-9)
            self.grid = (float(box["gx0"]), float(box["gy0"]), span / cells_per_side)
        self.bounds = box
        self.cells = checked_broadcast(polygon_cells(self.polygons, self.grid))

    def assign(self, points: DataFrame, x: str = "x", y: str = "y",
               out: str = "stratum") -> DataFrame:
        """Add ``out``: the stratum of the lowest-numbered polygon covering ``(x, y)``.

        Null when no polygon covers the point, it lies inside a hole, or it has
        no position.  Rows are neither added nor removed.
        """
        x0, y0, size = self.grid
        pts = points.withColumn("_cx", F.floor((F.col(x) - F.lit(x0)) / F.lit(size)).cast("int")) \
                    .withColumn("_cy", F.floor((F.col(y) - F.lit(y0)) / F.lit(size)).cast("int"))
        cells = self.cells.select(F.col("cx").alias("_cx"), F.col("cy").alias("_cy"),
                                  F.col("candidates").alias("_cand"))
        joined = pts.join(cells, on=["_cx", "_cy"], how="left")
        px, py = F.col(x), F.col(y)
        hits = F.filter("_cand", lambda c: polygon_covers(c["rings"], px, py))
        stratum = F.when(F.size(hits) > 0, hits[0]["stratum"])
        return joined.withColumn(out, stratum).drop("_cx", "_cy", "_cand")


# -- projection metadata --------------------------------------------------------------
_NUM = r"([-+]?[0-9]*\.?[0-9]+(?:[eE][-+]?[0-9]+)?)"


def _wkt_parameter(wkt: Column, name: str) -> Column:
    v = F.regexp_extract(wkt, r'(?i)PARAMETER\[\s*"' + name + r'"\s*,\s*' + _NUM + r"\s*\]", 1)
    return F.when(v == "", F.lit(None).cast("double")).otherwise(v.cast("double"))


def projection_parameters(layer_metadata: DataFrame) -> DataFrame:
    """Projection text and numeric parameters of each layer metadata document.

    The ``peXml`` element holds an escaped XML document; its ``WKT`` element
    holds the projection text, from which the parameters are read by pattern.
    """
    inner = F.expr("xpath_string(xml, '(//*[local-name()=\"peXml\"])[1]')")
    df = layer_metadata.select("layer", inner.alias("_inner"))
    wkt = F.expr("xpath_string(_inner, '(//*[local-name()=\"WKT\"])[1]')")
    df = df.select("layer", F.when(F.col("_inner") == "", None).otherwise(wkt).alias("wkt"))
    df = df.withColumn("wkt", F.when(F.col("wkt") == "", None).otherwise(F.col("wkt")))
    proj = F.regexp_extract("wkt", r'PROJECTION\[\s*"([^"]*)"', 1)
    sph_a = F.regexp_extract("wkt", r'SPHEROID\[\s*"[^"]*"\s*,\s*' + _NUM, 1)
    sph_f = F.regexp_extract("wkt", r'SPHEROID\[\s*"[^"]*"\s*,\s*[^,\]]+,\s*' + _NUM, 1)

    def nul(c, t):
        return F.when(c == "", F.lit(None).cast(t)).otherwise(c.cast(t))

    return df.select(
        "layer", "wkt",
        nul(proj, "string").alias("projection"),
        nul(sph_a, "double").alias("semi_major"),
        nul(sph_f, "double").alias("inverse_flattening"),
        _wkt_parameter(F.col("wkt"), "central_meridian").alias("central_meridian"),
        _wkt_parameter(F.col("wkt"), "latitude_of_origin").alias("latitude_of_origin"),
        _wkt_parameter(F.col("wkt"), "standard_parallel_1").alias("standard_parallel_1"),
        _wkt_parameter(F.col("wkt"), "standard_parallel_2").alias("standard_parallel_2"),
        _wkt_parameter(F.col("wkt"), "false_easting").alias("false_easting"),
        _wkt_parameter(F.col("wkt"), "false_northing").alias("false_northing"),
    )


def layer_projection(layer_metadata: DataFrame, layer: str = "strata") -> AlbersProjection:
    """The projection of one layer, read from its metadata document."""
    rows = checked_rows(projection_parameters(layer_metadata).where(F.col("layer") == layer),
                        f"metadata of layer {layer}", 1)
    if not rows:
        raise ValueError(f"no metadata document for layer {layer!r}")
    return AlbersProjection.from_row(rows[0])


def project(df: DataFrame, projection: AlbersProjection, lon: str = "lon", lat: str = "lat",
            x: str = "x", y: str = "y") -> DataFrame:
    """Add projected ``x`` and ``y`` columns (null without a position)."""
    px, py = projection.columns(lon, lat)
    return df.withColumn(x, px).withColumn(y, py)


# -- grid and extent ------------------------------------------------------------------
def strata_area(vertices: DataFrame) -> DataFrame:
    """One-row frame: total area of all polygons (holes subtracted) and the vertex box."""
    ordered = vertices.groupBy("polygon_order", "ring").agg(
        F.array_sort(F.collect_list(F.struct("vertex", "x", "y"))).alias("pts"),
        F.min("x").alias("min_x"), F.max("x").alias("max_x"),
        F.min("y").alias("min_y"), F.max("y").alias("max_y"))
    pts = F.col("pts")
    shoelace = F.aggregate(
        F.sequence(F.lit(1), F.size(pts) - 1), F.lit(0.0),
        lambda acc, i: acc + (pts[i - 1]["x"] * pts[i]["y"] - pts[i]["x"] * pts[i - 1]["y"]))
    ring_area = F.abs(shoelace) / 2
    signed = F.when(F.col("ring") == 0, ring_area).otherwise(-ring_area)
    return ordered.agg(F.sum(signed).alias("area"),
                       F.min("min_x").alias("min_x"), F.max("max_x").alias("max_x"),
                       F.min("min_y").alias("min_y"), F.max("max_y").alias("max_y"))


def grid_spec(vertices: DataFrame, n: int = defaults.GRID_POINTS) -> dict | None:
    """Lattice of about ``n`` points over the strata box: origin, step and size.

    The step is ``sqrt(total area / n)`` and the first point sits half a step
    inside the lower-left corner of the vertex box.  Only these few numbers
    pass through the driver.
    """
    meta = checked_rows(strata_area(vertices), "strata area", 1)[0]
    if meta["area"] is None or meta["area"] <= 0:
        return None
    s = math.sqrt(meta["area"] / n)
    # Two spare columns and rows absorb rounding; ``lattice`` trims them.
    ni = max(int(math.floor((meta["max_x"] - meta["min_x"] - s / 2) / s)) + 2, 0)
    nj = max(int(math.floor((meta["max_y"] - meta["min_y"] - s / 2) / s)) + 2, 0)
    return {"min_x": meta["min_x"], "min_y": meta["min_y"], "max_x": meta["max_x"],
            "max_y": meta["max_y"], "step": s, "ni": ni, "nj": nj}


def lattice(rows: DataFrame, spec: dict, index: StrataIndex) -> DataFrame:
    """Every row of ``rows`` times the grid points inside the strata.

    Points are generated from the row itself (an explode over the lattice
    index), so a grid shared by many species needs no join.
    """
    s, ni = spec["step"], spec["ni"]
    pts = rows.select("*", F.explode(F.sequence(F.lit(0), F.lit(ni * spec["nj"] - 1))).alias("_gid"))
    pts = pts.withColumn(
        "x", F.lit(spec["min_x"]) + F.lit(s / 2) + (F.col("_gid") % ni).cast("double") * F.lit(s)
    ).withColumn(
        "y", F.lit(spec["min_y"]) + F.lit(s / 2) + F.expr(f"_gid div {ni}").cast("double") * F.lit(s)
    ).drop("_gid")
    pts = pts.where((F.col("x") <= spec["max_x"]) & (F.col("y") <= spec["max_y"]))
    return index.assign(pts).where(F.col("stratum").isNotNull())


def prediction_grid(spark: SparkSession, vertices: DataFrame, index: StrataIndex,
                    n: int = defaults.GRID_POINTS) -> DataFrame:
    """A regular lattice of about ``n`` points inside the strata.

    Candidate points are generated in parallel with ``spark.range`` and kept
    when the stratum lookup covers them.
    """
    spec = grid_spec(vertices, n)
    if spec is None:
        return spark.createDataFrame([], "x double, y double, stratum string")
    s, ni = spec["step"], spec["ni"]
    cand = spark.range(0, ni * spec["nj"]).select(
        (F.lit(spec["min_x"]) + F.lit(s / 2) + (F.col("id") % ni).cast("double") * F.lit(s)).alias("x"),
        (F.lit(spec["min_y"]) + F.lit(s / 2)
         + F.expr(f"id div {ni}").cast("double") * F.lit(s)).alias("y"))
    cand = cand.where((F.col("x") <= spec["max_x"]) & (F.col("y") <= spec["max_y"]))
    return index.assign(cand).where(F.col("stratum").isNotNull())
