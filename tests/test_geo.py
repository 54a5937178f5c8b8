from flightspark.operators.geo import zone_of_points

import brute


def pt(x, y):
    return {"lon": float(x), "lat": float(y)}


def square(x0, y0, x1, y1):
    return [pt(x0, y0), pt(x1, y0), pt(x1, y1), pt(x0, y1), pt(x0, y0)]


POLYGONS = [
    # A square with a square hole.
    {"polygon_id": 10, "timezone": "Zone/Holed", "rings": [square(0, 0, 10, 10), square(4, 4, 6, 6)]},
    # An L-shaped (concave) polygon.
    {"polygon_id": 20, "timezone": "Zone/Concave",
     "rings": [[pt(20, 0), pt(30, 0), pt(30, 3), pt(23, 3), pt(23, 10), pt(20, 10), pt(20, 0)]]},
    # The hole of polygon 10 is filled by another polygon.
    {"polygon_id": 30, "timezone": "Zone/Enclave", "rings": [square(4, 4, 6, 6)]},
    # Overlaps polygon 10; the smaller id wins there.
    {"polygon_id": 5, "timezone": "Zone/Overlap", "rings": [square(8, 8, 12, 12)]},
    {"polygon_id": 40, "timezone": "Zone/Triangle",
     "rings": [[pt(-10, -10), pt(-2, -10), pt(-6, -4)]]},
]

POINTS = [(1, 1.0, 1.0), (2, 5.0, 5.0), (3, 25.0, 8.0), (4, 21.0, 8.0), (5, 9.0, 9.0), (6, 50.0, 50.0),
          (7, -6.0, -8.0), (8, -9.5, -4.5), (9, 11.0, 11.0)]


def test_zones_match_brute_force(spark):
    polygons = spark.createDataFrame(POLYGONS, "polygon_id long, timezone string, "
                                     "rings array<array<struct<lon: double, lat: double>>>")
    points = spark.createDataFrame(POINTS, "id long, longitude double, latitude double")
    got = {r.id: r.timezone for r in zone_of_points(points, polygons, key="id", cell=3.0).collect()}
    expected = {i: brute.zone_at(x, y, POLYGONS) for i, x, y in POINTS}
    assert got == expected
    assert got[2] == "Zone/Enclave" and got[3] is None and got[4] == "Zone/Concave"
    assert got[5] == "Zone/Overlap" and got[6] is None and got[7] == "Zone/Triangle"
