import json

import pytest

from staylens.jobs.ingest.tables import scan_geojson
from tests.comparing import assert_same_rows
from tests.tables import box, polygon, write_tables

SQUARE = box(0, 0, 1, 1)


@pytest.mark.parametrize("name", ["neighbourhoods.geojson", "boundaries.geojsonl"])
def test_scan_preserves_feature_order(spark, tmp_path, name):
    geometries = [
        {"type": "Polygon", "coordinates": [SQUARE[:-1]]},
        None,
        {"coordinates": [[SQUARE], [SQUARE, SQUARE]], "type": "MultiPolygon"},
    ]
    features = [
        {
            "type": "Feature",
            "geometry": geometry,
            "properties": {"neighbourhood": label},
        }
        for label, geometry in zip("ZYX", geometries)
    ]
    collection = json.dumps(
        {"type": "FeatureCollection", "features": features}, indent=2
    )
    json_lines = "\n".join(map(json.dumps, features))
    (tmp_path / name).write_text(json_lines if name.endswith("l") else collection)
    rings = scan_geojson(spark, tmp_path).select(
        "feature_pos", "polygon_pos", "ring_pos", "neighbourhood", "vertices"
    )
    expected = [
        (0, 0, 0, "Z", 5),
        (2, 0, 0, "X", 5),
        (2, 1, 0, "X", 5),
        (2, 1, 1, "X", 5),
    ]
    assert_same_rows(rings, expected)


def test_invalid_geometries_are_reported(spark, tmp_path):
    # Synthetic geometries, deliberately corrupted for this test.
    expected_reasons = {
        None: "no_geometry",
        polygon(SQUARE)[:-2]: "not_json",
        polygon(SQUARE) + "}": "not_json",
        polygon(SQUARE).replace("Polygon", "polygon"): "not_a_polygon",
        polygon(SQUARE).replace("Polygon", "MultiPolygon"): "bad_coordinates",
        polygon([SQUARE]): "bad_coordinates",
        polygon(SQUARE, []): "bad_coordinates",
        polygon(SQUARE, None): "bad_coordinates",
        polygon(SQUARE[:2]): "bad_coordinates",
        polygon([*SQUARE, [1]]): "bad_coordinates",
        polygon([*SQUARE, ["1", "2"]]): "bad_coordinates",
        polygon([*SQUARE, [1, None]]): "bad_coordinates",
    }
    rows = [
        {"geometry_json": text} for text in [*expected_reasons, polygon(SQUARE[:3])]
    ]
    scan_geojson(spark, write_tables(tmp_path, boundaries=rows), str(tmp_path / "out"))
    invalid_df = spark.read.parquet(str(tmp_path / "out" / "unusable"))
    assert_same_rows(
        invalid_df.select("geometry_json", "reason"), expected_reasons.items()
    )
    (ring,) = spark.read.parquet(str(tmp_path / "out" / "rings")).collect()
    assert ring.points == [(0, 0), (1, 0), (1, 1), (0, 0)]
