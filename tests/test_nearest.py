"""Nearest targets against a comparison of all pairs."""

import math
import random

from gridlytics.operators.nearest import nearest


def km(a, b):
    p, q = math.radians(a[0]), math.radians(b[0])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, h)))


def test_nearest_equals_all_pairs(spark):
    """A crowded city, many targets at one spot, islands, both sides of the date line, and the poles."""
    rnd = random.Random(5)
    city = [(39.9 + rnd.gauss(0, 0.02), 116.4 + rnd.gauss(0, 0.02)) for _ in range(300)]
    far = [(rnd.uniform(-90, 90), rnd.uniform(-180, 180)) for _ in range(60)]
    places = city + [(39.95, 116.5)] * 20 + far + [(0.0, 179.99), (0.0, -179.99), (0.0, 180.0), (90.0, 0.0), (-90.0, 10.0)]
    targets = dict(enumerate(places))
    points = dict(enumerate(places[::6] + places[-5:]))
    frame = lambda rows, name: spark.createDataFrame([(i, *p) for i, p in rows.items()], f"{name} int, lat double, lon double")
    found = {}
    for r in nearest(frame(points, "point_id"), frame(targets, "target_id"), 4).orderBy("point_id", "rank").collect():
        found.setdefault(r.point_id, []).append((r.distance_km, r.target_id))
    assert set(found) == set(points)
    for i, p in points.items():
        expected = sorted((km(p, t), j) for j, t in targets.items())[:4]
        assert all(math.isclose(a[0], b[0], abs_tol=1e-4) for a, b in zip(found[i], expected)) and len(found[i]) == 4
    spot = next(i for i, p in points.items() if p == (39.95, 116.5))
    assert [j for _, j in found[spot]] == [300, 301, 302, 303]


def test_fewer_targets_than_wanted(spark):
    points = spark.createDataFrame([(1, 10.0, 10.0), (2, -60.0, 170.0)], "point_id int, lat double, lon double")
    targets = spark.createDataFrame([(7, 10.0, 11.0), (8, 50.0, 11.0)], "target_id int, lat double, lon double")
    assert sorted((r.point_id, r.rank, r.target_id) for r in nearest(points, targets, 3).collect()) == [(1, 1, 7), (1, 2, 8), (2, 1, 7), (2, 2, 8)]
    assert nearest(points, targets.limit(0), 3).isEmpty()
