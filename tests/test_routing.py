"""Routes against Dijkstra's algorithm on small networks made up for the tests."""

from __future__ import annotations

import heapq
import math
import random

from roadflow.operators import routing


def dijkstra(links: dict, start: int, closed: set) -> dict[int, float]:
    reached, queue = {}, [(0.0, start)]
    while queue:
        metres, at = heapq.heappop(queue)
        if at in reached:
            continue
        reached[at] = metres
        if at == start or at not in closed:
            for to, length in links.get(at, {}).items():
                heapq.heappush(queue, (metres + length, to))
    return reached


def test_routes_equal_dijkstra(spark):
    rng = random.Random(5)
    places = {i: (rng.uniform(0, 100), rng.uniform(0, 100)) for i in range(1, 31)}
    edges = [(i, rng.randint(1, 24)) for i in range(1, 25) for _ in range(2)] + [(26, 27), (27, 28), (3, 3), (4, 99), (None, 5), (1, 2), (2, 1), (1, 2)]
    links: dict = {}
    for a, b in edges:
        if a in places and b in places and a != b:
            links.setdefault(a, {})[b] = links.setdefault(b, {})[a] = math.dist(places[a], places[b])
    closed = {2, 5, 9, 14, 20, 27}
    trips = [(n, rng.randint(1, 30), rng.randint(1, 30)) for n in range(150)] + [(200, 7, 7), (201, 9, 9), (202, 26, 28), (203, 1, 99), (204, None, 1)]
    junctions = spark.createDataFrame([(i, *at) for i, at in places.items()], "junction_id long, x double, y double")
    found = routing.reroute(spark.createDataFrame(trips + trips[:9], "trip_id long, src long, dst long"),
                            routing.road_links(spark.createDataFrame(edges, "src long, dst long"), junctions), junctions,
                            spark.createDataFrame([(i,) for i in closed], "junction_id long"))
    rows = {r.trip_id: r for r in found.collect()}
    assert found.count() == len(rows) and set(rows) == {n for n, a, b in trips if a in places and b in places}
    for r in rows.values():
        for metres, way in ((r.shortest_metres, set()), (r.clear_metres, closed)):
            want = dijkstra(links, r.src, way).get(r.dst)
            assert (metres is None) == (want is None) and (want is None or math.isclose(metres, want, abs_tol=1e-9))
        if r.route:
            assert (r.route[0], r.route[-1]) == (r.src, r.dst) and not closed & set(r.route[1:-1])
            assert math.isclose(sum(links[a][b] for a, b in zip(r.route, r.route[1:])), r.clear_metres, abs_tol=1e-9)
