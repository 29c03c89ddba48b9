"""Clusters of grid cells that touch in space and time.

The grid is cut into tiles of bounded size. The cells of a tile are linked in
one task; the clusters of neighbouring tiles are then joined where their cells
touch across a border, so a cluster may run over any number of tiles.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from envpanel.operators.graphs import connected_components
from envpanel.session import scratch_path, ship_package, write_and_read

#: Cells along a tile's sides, and its days.
TILE = {"x": 128, "y": 128, "day": 32}
#: The half of the 26 steps to a touching cell that leads to a later one by day, x and y.
STEPS = [step for step in product((-1, 0, 1), repeat=3) if step > (0, 0, 0)]


def _tile(column: Column, name: str) -> Column:
    return F.floor(column / TILE[name])


def _link_tile(cells: pa.Table) -> pa.Table:
    """Add to each cell of a tile the first cell, by day, x and y, that it is linked with inside the tile."""
    day, x, y = (cells[name].to_numpy().astype(np.int64) for name in ("day", "x", "y"))
    # Numbers in the order of day, x and y, with room for steps over the tile's edge.
    wide, deep = TILE["y"] + 2, TILE["x"] + 2
    number = ((day - day.min()) * deep + x - x.min()) * wide + y - y.min()
    order = np.argsort(number)
    number = number[order]
    links = []
    for later, right, up in STEPS:
        wanted = number + (later * deep + right) * wide + up
        place = np.minimum(np.searchsorted(number, wanted), len(number) - 1)
        found = np.flatnonzero(number[place] == wanted)
        links.append((found, place[found]))
    a, b = (np.concatenate(ends) for ends in zip(*links))
    first = np.arange(len(number))
    while True:
        lower = first.copy()
        np.minimum.at(lower, first[a], first[b])
        np.minimum.at(lower, first[b], first[a])
        lower = lower[lower]
        if (lower == first).all():
            break
        first = lower
    firsts = cells.take(order).take(first)
    return cells.take(order).append_column("first_day", firsts["day"]).append_column("first_x", firsts["x"]).append_column(
        "first_y", firsts["y"])


def touching_cells(cells: DataFrame) -> DataFrame:
    """Give each cell its cluster: the first cell, by day, x and y, that a chain of touching cells leads to.

    ``cells`` has distinct whole numbers ``day``, ``x`` and ``y``. Two cells
    touch if none of the three differs by more than 1. Returned are these and
    ``cluster``, a struct of day, x and y.
    """
    ship_package(cells.sparkSession)
    cells = cells.select(*(F.col(name).cast("long") for name in TILE))
    tiles = cells.groupBy(*(_tile(F.col(name), name).alias(f"tile_{name}") for name in TILE))
    linked = tiles.applyInArrow(_link_tile, ", ".join(f"{name} long" for name in [*TILE, "first_day", "first_x", "first_y"]))
    linked = linked.select(*TILE, F.struct(*(F.col(f"first_{name}").alias(name) for name in ("day", "x", "y"))).alias("first"))
    linked = write_and_read(linked, scratch_path(cells.sparkSession, "linked_cells"))
    groups = connected_components(_links_over_borders(linked))
    return linked.join(groups, linked["first"] == groups["node"], "left").select(
        *TILE, F.coalesce("component", "first").alias("cluster")
    )


def _links_over_borders(linked: DataFrame) -> DataFrame:
    """Pairs of clusters from different tiles that have touching cells."""
    at_border = linked.where(" OR ".join(f"pmod({name}, {size}) IN (0, {size - 1})" for name, size in TILE.items()))
    steps = F.array(*(F.struct(*(F.lit(s).alias(n) for s, n in zip(step, ("day", "x", "y")))) for step in STEPS))
    leaves_tile = lambda step: F.array_contains(
        F.array(*(_tile(F.col(name) + step[name], name) != _tile(F.col(name), name) for name in TILE)), True
    )
    wanted = at_border.select(*TILE, F.col("first").alias("a"), F.explode(F.filter(steps, leaves_tile)).alias("step"))
    wanted = wanted.select("a", *((F.col(name) + F.col(f"step.{name}")).alias(name) for name in TILE))
    return wanted.join(at_border.withColumnRenamed("first", "b"), list(TILE)).select("a", "b").distinct()
