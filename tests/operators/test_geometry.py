"""Tests that the grid-based area lookup matches a brute-force point-in-polygon search."""

import random
from itertools import pairwise
from math import cos, inf, isfinite, nan, sin, tau

import pytest

from millrace.operators.geometry import parse_polygons, tag_areas
from tests.support import assert_rows

_rng = random.Random(2)


def make_star_polygon(
    x: float, y: float, max_radius: float
) -> list[tuple[float, float]]:
    polar_coords = [(tau * i / 9, max_radius * _rng.uniform(0.2, 1)) for i in range(9)]
    vertices = [
        (x + radius * cos(angle), y + radius * sin(angle))
        for angle, radius in polar_coords
    ]
    return [*vertices, vertices[0]]


AREAS = [
    (n % 25, make_star_polygon(_rng.uniform(0, 10), _rng.uniform(0, 10), 1.5))
    for n in range(60)
]
AREAS += [(70, make_star_polygon(5, 5, 9)), (80, make_star_polygon(1e6, -1e6, 50))]
POINTS = [(_rng.uniform(-5, 15), _rng.uniform(-5, 15)) for _ in range(600)]
POINTS += [(5.0, 5.0)] * 300 + [
    (1e6, -1e6),
    (0.0, -0.0),
    (nan, 5.0),
    (5.0, inf),
    (None, 5.0),
]


def find_containing_area(x: float | None, y: float) -> int | None:
    if x is None or not isfinite(x + y):
        return None

    def count_ray_crossings(ring) -> int:
        return sum(
            (y0 > y) != (y1 > y) and x < x0 + (y - y0) * (x1 - x0) / (y1 - y0)
            for (x0, y0), (x1, y1) in pairwise(ring)
        )

    return min(
        (area_id for area_id, ring in AREAS if count_ray_crossings(ring) % 2),
        default=None,
    )


@pytest.mark.parametrize("is_large", [False, True])
def test_tags_points_with_lowest_containing_area_id(frame, request, is_large):
    if is_large:
        request.getfixturevalue("as_if_large")
    lines = [
        (f"{area_id};" + ",".join(f"{x} {y}" for x, y in ring),)
        for area_id, ring in AREAS
    ]
    areas = parse_polygons(frame("line_text string", lines))
    result_df = tag_areas(
        frame("x double, y double", POINTS), areas, {"area": ("x", "y")}
    )
    assert_rows(result_df, [(x, y, find_containing_area(x, y)) for x, y in POINTS])


def test_ignores_malformed_polygon_lines(frame):
    # Synthetic malformed lines.
    lines = [
        "zip;outline",
        "",
        "1;0 0,1 0,0 0",
        "2;0 0,1 0,1 1,0 1",
        "x;0 0,1 0,1 1,0 0",
    ]
    lines += ["3;0 0,1 0,1 1,0 0,", "4;0 0,1e999 0,1 1,0 0"]
    areas = parse_polygons(frame("line_text string", [(line,) for line in lines]))
    result_df = tag_areas(
        frame("x double, y double", [(0.9, 0.1)]), areas, {"area": ("x", "y")}
    )
    assert_rows(result_df, [(0.9, 0.1, None)])
