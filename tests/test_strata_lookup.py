"""The strata lookup on detailed borders, against plain even-odd counting over all edges."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from trawlspark.operators.spatial import StrataIndex


def coast(rng, x, y, size, corners):
    """A ragged closed ring around a point, with heights on a grid so that corners line up."""
    angle = np.sort(rng.uniform(0, 2 * np.pi, corners))
    reach = size * rng.uniform(0.5, 1, corners)
    ring = np.stack([x + reach * np.cos(angle), np.round(y + reach * np.sin(angle), 1)], 1)
    return np.concatenate([ring, ring[:1]])


def inside(ring, x, y, border):
    """Whether each point is inside; ``border`` is the answer on level edges, the only ones that points here lie on."""
    x1, y1, x2, y2 = ring[:-1, 0], ring[:-1, 1], ring[1:, 0], ring[1:, 1]
    level = ((y1 == y2) & (y1 == y[:, None]) & (np.minimum(x1, x2) <= x[:, None]) & (x[:, None] <= np.maximum(x1, x2))).any(1)
    up = (y1 > y[:, None]) != (y2 > y[:, None])
    with np.errstate(divide="ignore", invalid="ignore"):
        odd = (up & (x[:, None] < (x2 - x1) * (y[:, None] - y1) / (y2 - y1) + x1)).sum(1) % 2 == 1
    return np.where(level, border, odd)


def test_detailed_borders(spark):
    rng = np.random.default_rng(3)
    # Two overlapping polygons, the first with a hole, and a small one far away.
    rings = {(1, 0): coast(rng, 0, 0, 10, 900), (1, 1): coast(rng, 0, 0, 3, 200),
             (2, 0): coast(rng, 6, 2, 9, 700), (3, 0): coast(rng, 40, 30, 1, 5)}
    rows = [(p, f"s{p}", r, k, float(x), float(y)) for (p, r), ring in rings.items() for k, (x, y) in enumerate(ring)]
    vertices = spark.createDataFrame(rows, "polygon_order int, stratum string, ring int, vertex int, x double, y double")
    x = np.concatenate([rng.uniform(-12, 42, 6000), rng.uniform(-10, 15, 6000)])
    y = np.round(np.concatenate([rng.uniform(-12, 32, 6000), rng.uniform(-10, 12, 6000)]), 2)
    hit = {key: inside(ring, x, y, border=key[1] == 0) for key, ring in rings.items()}
    want = np.select([hit[1, 0] & ~hit[1, 1], hit[2, 0], hit[3, 0]], ["s1", "s2", "s3"], "")
    points = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(zip(x, y))], "id int, x double, y double")
    for cells in (64, 7):
        index = StrataIndex(vertices, cells)
        found = {r.id: r.stratum or "" for r in index.assign(points).collect()}
        assert [found[i] for i in range(len(x))] == want.tolist()
        kept = index.cells.select(F.explode("candidates.rings").alias("r")).select(F.explode("r.edges").alias("e"))
        # An edge is kept only in the cells that its own bounding box meets.
        place = [np.floor((ring - index.grid[:2]) / index.grid[2]) for ring in rings.values()]
        assert kept.select(F.sum(F.size("e"))).first()[0] == sum((np.abs(np.diff(p, axis=0)) + 1).prod(1).sum() for p in place)
