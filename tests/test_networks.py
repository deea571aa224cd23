"""Reports that follow links or fit a model, against plain versions."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa

from quarry.operators.graph import connected_groups
from quarry.plans.flights import shortest_routes
from quarry.plans.incidents import cells_met, incident_series, near_repeat_incidents
from quarry.plans.players import SKILLS, expected_ratings
from quarry.plans.recommendations import _pairs, product_recommendations
from quarry.streaming.orders import run_order_burst_stream


def _roots(nodes, links) -> dict:
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_connected_groups(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(40)] + [(rng.randrange(100, 300), rng.randrange(100, 300)) for _ in range(120)] + [(7, 7)]
    expected = {n: r for n, r in _roots({x for p in links for x in p}, links).items() if n != r}
    got = connected_groups(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.root for r in got} == expected and len(got) == len(expected)
    assert connected_groups(spark.createDataFrame([], "a long, b long")).count() == 0


def test_incident_series_follow_all_links(spark):
    rng = random.Random(8)
    start = dt.datetime(2016, 12, 20)
    rows = [(i, rng.choice(["THEFT", "ARSON"]), rng.randrange(-3000, 9000), rng.randrange(6000),
             start + dt.timedelta(seconds=rng.randrange(60 * 86400))) for i in range(300)]
    # Just within both limits, and just beyond each.
    rows += [(900, "FRAUD", 0, 0, start), (901, "FRAUD", 600, 800, start + dt.timedelta(days=14)),
             (902, "FRAUD", 1600, 801, start + dt.timedelta(days=14)), (903, "FRAUD", 0, 0, start - dt.timedelta(days=14, seconds=1))]
    near = lambda a, b: (a[1] == b[1] and abs(a[4] - b[4]) <= dt.timedelta(days=14)
                         and (a[2] - b[2]) ** 2 + (a[3] - b[3]) ** 2 <= 1000 ** 2)
    root = _roots([r[0] for r in rows], [(a[0], b[0]) for a in rows for b in rows if a[0] < b[0] and near(a, b)])
    root[950] = 950
    us = "%m/%d/%Y %I:%M:%S %p"
    text = [(i, kind, str(x), str(y), at.strftime(us), "01/01/2018 01:00:00 AM") for i, kind, x, y, at in rows]
    text += [(950, "FRAUD", "0", "0", None, "01/01/2018 01:00:00 AM"), (951, "FRAUD", None, "0", text[0][4], text[0][5])]
    got = incident_series(spark.createDataFrame(
        text, "id long, primary_type string, x_coordinate string, y_coordinate string, date string, updated_on string")).collect()
    assert {r.id: r.series_id for r in got} == root and len(got) == len(root)
    assert all(r.incidents == list(root.values()).count(r.series_id) for r in got)


def test_shortest_routes_match_all_ways(spark):
    rng = random.Random(4)
    names = [f"A{i}" for i in range(12)]
    rows = [(rng.choice(names), rng.choice(names), float(rng.randrange(1, 9)) / 10) for _ in range(40)]
    rows += [("A0", "B", 0.3), ("A0", "C", 0.1), ("C", "B", 0.2), ("A0", "D", -1.0), ("A0", "D", float("nan")),
             ("A0", "D", float("inf")), ("A0", "D", None)]
    every = [*names, "B", "C", "D"]
    best = {}
    for a, b, d in rows:
        if a != b and d is not None and 0 <= d < float("inf"):
            best[a, b] = min(best.get((a, b), (99, 0)), (round(d * 10), 1))
    for k in every:
        for a in every:
            for b in every:
                if a != b and (a, k) in best and (k, b) in best:
                    way = tuple(x + y for x, y in zip(best[a, k], best[k, b], strict=True))
                    best[a, b] = min(best.get((a, b), way), way)
    got = shortest_routes(spark.createDataFrame(rows, "origin string, destination string, distance double")).collect()
    assert {(r.origin, r.destination): (round(r.distance * 10), r.flights) for r in got} == best and len(got) == len(best)


def test_expected_ratings_are_the_least_squares_fit(spark):
    rng = np.random.default_rng(1)
    skills = rng.integers(1, 99, (200, len(SKILLS))).astype(float)
    skills[:, 6] = skills[:, 5]  # two skills that say the same
    rating = skills @ rng.random(len(SKILLS)) + rng.normal(0, 3, 200)
    design = np.column_stack((np.ones(200), skills))
    expected = design @ np.linalg.lstsq(design[:150], rating[:150], rcond=None)[0]
    rows = [(i, i, float(rating[i]) if i < 150 else None, *skills[i].tolist()) for i in range(200)]
    rows.append((200, 200, 50.0, None, *skills[0].tolist()[1:]))
    ddl = "id long, player_api_id long, overall_rating double, " + ", ".join(f"{s} double" for s in SKILLS)
    table = spark.createDataFrame(rows, ddl)
    got = {r.id: r.expected_rating for r in expected_ratings(table).collect()}
    assert np.allclose([got.pop(i) for i in range(200)], expected) and not got
    assert {r.expected_rating for r in expected_ratings(table.where("overall_rating IS NULL")).collect()} == {None}


def test_recommendations_do_not_depend_on_the_blocks(spark):
    rng = random.Random(6)
    orders = spark.createDataFrame([(i, rng.randrange(25)) for i in range(90)], "order_id long, order_customer_id long")
    items = spark.createDataFrame([(rng.randrange(100), rng.randrange(20)) for _ in range(250)],
                                  "order_item_order_id long, order_item_product_id long")
    rows = lambda **o: sorted((r.customer_id, r.position, r.product_id, round(r.score, 9))
                              for r in product_recommendations(orders, items, **o).collect())
    assert rows() == rows(block_cells=120) != []
    assert product_recommendations(orders, items.limit(0)).count() == 0


def test_late_orders_correct_earlier_alerts(spark, tmp_dir):
    ddl = "order_id long, order_date string, order_customer_id long, order_status string"
    land = lambda name, rows: spark.createDataFrame(
        [(i, f"2014-01-{day:02d} 00:00:00.0", 1, None) for i, day in rows], ddl).write.parquet(f"{tmp_dir}/in/{name}")
    run = lambda: sorted((r.order_date.day, r.orders_in_week) for r in run_order_burst_stream(
        spark, f"{tmp_dir}/in/*", f"{tmp_dir}/checkpoint", f"{tmp_dir}/table").collect())
    land("a", [(1, 1), (2, 2), (3, 2), (4, 7), (5, 8), (5, 8)])
    assert run() == []
    land("b", [(6, 3), (5, 8)])
    assert run() == [(7, 5), (8, 5)]
    assert run() == [(7, 5), (8, 5)]


def test_rows_made_for_each_step_are_not_broadcast(spark):
    cells = spark.createDataFrame([("THEFT", x, 0, 0, x) for x in range(4)], "primary_type string, cx long, cy long, period long, node long")
    met = cells_met(cells, [(0, 1, 0), (0, 2, 0)])
    assert "Broadcast" not in met._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.a.node, r.b.node) for r in met.collect()) == [(0, 1), (0, 2), (1, 2), (1, 3), (2, 3)]


def test_near_repeats_look_into_few_cells(spark):
    rng = random.Random(5)
    start = dt.datetime(2016, 12, 20)
    rows = [(i, rng.choice(["THEFT", "ARSON"]), rng.randrange(-3000, 6000), rng.randrange(-2000, 4000),
             start + dt.timedelta(hours=rng.randrange(60 * 24))) for i in range(300)]
    # Just within both limits, and just beyond each; all on edges of the grid.
    rows += [(900, "FRAUD", 0, 0, start), (901, "FRAUD", 1000, 0, start + dt.timedelta(days=14)),
             (902, "FRAUD", 2001, 0, start + dt.timedelta(days=14)), (903, "FRAUD", 0, 0, start - dt.timedelta(days=14, seconds=1))]
    expected = {a[0]: sum(a[1] == b[1] and dt.timedelta(0) < a[4] - b[4] <= dt.timedelta(days=14)
                          and (a[2] - b[2]) ** 2 + (a[3] - b[3]) ** 2 <= 1000 ** 2 for b in rows) for a in rows}
    us = "%m/%d/%Y %I:%M:%S %p"
    table = spark.createDataFrame([(i, kind, str(x), str(y), at.strftime(us), "01/01/2018 01:00:00 AM") for i, kind, x, y, at in rows],
                                  "id long, primary_type string, x_coordinate string, y_coordinate string, date string, updated_on string")
    for crowd in (5000, 3):
        got = near_repeat_incidents(table, crowd=crowd)
        assert {r.id: r.earlier_nearby for r in got.collect()} == expected
    # Only the points that look into cells are dealt anew after they became several rows, and only once.
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join Inner") == 1


def test_pairs_of_products_are_counted_within_baskets(spark):
    # Large baskets are counted in several steps.
    baskets = [sorted(random.Random(i).sample(range(10, 60), 5 + i)) for i in range(20)]
    batch = pa.RecordBatch.from_pydict({"customer_id": list(range(20)), "products": baskets})
    expected = Counter(pair for b in baskets for pair in combinations(b, 2))
    catalogue = spark.sparkContext.broadcast(np.arange(10, 60))
    for most in (1, 100, 1 << 21):
        got = Counter()
        for part in _pairs(catalogue, most)([batch]):
            for p, q, n in zip(*(c.to_pylist() for c in part.columns), strict=True):
                got[p, q] += n
        assert got == expected
