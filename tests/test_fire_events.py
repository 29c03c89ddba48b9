import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal, InvalidOperation
from itertools import product
from math import floor

from pyspark.sql import functions as F

from envpanel.operators.clusters import touching_cells
from envpanel.plans.fire import build_fire_events, fire_events
from envpanel.session import read_table
from envpanel.sources.feed_files import DETECTION_COLUMNS


def clusters(cells):
    """The first cell of the cluster of each cell, by walking from cell to cell."""
    cells, found = set(cells), {}
    for start in sorted(cells):
        if start in found:
            continue
        todo = [start]
        found[start] = start
        while todo:
            day, x, y = todo.pop()
            for a, b, c in product((-1, 0, 1), repeat=3):
                near = (day + a, x + b, y + c)
                if near in cells and near not in found:
                    found[near] = start
                    todo.append(near)
    return found


def check(spark, cells):
    frame = spark.createDataFrame(list(cells), "day long, x long, y long")
    got = {(r.day, r.x, r.y): tuple(r.cluster) for r in touching_cells(frame).collect()}
    assert got == clusters(cells)


def test_chains_over_many_tiles_and_scattered_cells(spark):
    chain = {(100 + abs(i % 80 - 40), i - 700, (i // 2) - 300) for i in range(1500)}
    rng = random.Random(5)
    scattered = {(rng.randrange(60), rng.randrange(-160, 160), rng.randrange(100, 140)) for _ in range(9000)}
    corners = {(31, 127, 127), (32, 128, 128), (64, -1, -1), (63, 0, 0), (63, 0, 2)}
    check(spark, chain | {(d + 1000, x, y) for d, x, y in scattered} | {(d + 5000, x, y) for d, x, y in corners})


def brute_force(rows):
    cells, power = defaultdict(int), defaultdict(list)
    for r in {tuple(r) for r in rows}:
        r = dict(zip(DETECTION_COLUMNS, r))
        try:
            x, y = (floor(100 * Decimal(r[c])) for c in ("longitude", "latitude"))
            cell = (dt.date.fromisoformat(r["acq_date"]), x, y)
        except (TypeError, ValueError, OverflowError, InvalidOperation):
            continue
        cells[cell] += 1
        if r["frp"] is not None:
            power[cell].append(float(r["frp"]))
    events = defaultdict(list)
    for cell, first in clusters((d.toordinal(), x, y) for d, x, y in cells).items():
        events[first].append((dt.date.fromordinal(cell[0]), *cell[1:]))
    for (day, x, y), members in events.items():
        frp = [p for m in members for p in power[m]]
        yield (dt.date.fromordinal(day), x, y, max(m[0] for m in members), len({m[1:] for m in members}),
               sum(cells[m] for m in members), round(sum(frp), 6) if frp else None)


def test_events_match_brute_force(spark, small, odd):
    for base in (small.replace("sf0.01", "sf0.001"), odd):
        rows = read_table(spark, base, "fire_detections_raw").select(*DETECTION_COLUMNS).collect()
        got = [(*tuple(r)[:6], None if r.frp_sum is None else round(r.frp_sum, 6)) for r in fire_events(spark, base).collect()]
        assert len(got) > 10 and set(got) == set(brute_force(rows)) and len(got) == len(set(got))


def test_cells_are_exact_and_unreadable_places_are_left_out(spark):
    # Made-up coordinates at the edges of cells, and texts that are no coordinates.
    places = ["0.29", "0.290", "-0.01", "-0.0100001", "1e1", " 5.55 ", "NaN", "5d", "", None, "0.28999999999999999999999"]
    rows = [(str(i), p, "2025-01-01") for i, p in enumerate(places)]
    raw = spark.createDataFrame(rows, "satellite string, longitude string, acq_date string")
    raw = raw.select(*(F.col(c) if c in raw.columns else F.lit("50" if c == "latitude" else None).alias(c) for c in DETECTION_COLUMNS))
    events = {(r.start_x, r.n_detections, r.frp_sum) for r in build_fire_events(raw).collect()}
    assert events == {(28, 3, None), (-2, 2, None), (1000, 1, None), (555, 1, None)}
    assert build_fire_events(raw.limit(0)).count() == 0
