"""Point-in-polygon lookups in planar coordinates.

Polygons are indexed on a grid, which turns the spatial join into an equi-join on the grid cell
followed by an exact containment test against the few candidate polygons in that cell.
"""

import math
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import column
from millrace.functions.numbers import DECIMAL_PATTERN, INTEGER, clip, is_finite
from millrace.operators.joins import fits_broadcast, lookup_join
from millrace.plans.filters import filter_without_pushdown
from millrace.workspace import materialize

CELLS_PER_AREA_SIDE = 4
MAX_CELLS_PER_SIDE = 2048


def parse_polygons(lines: DataFrame) -> DataFrame:
    """Parse lines like 'area;x y,x y,...' into polygons (``area``, ``ring``).

    A ring must be closed and have at least four points. Invalid lines are dropped.
    """
    text = F.col("line_text")
    point_re = f"{DECIMAL_PATTERN} {DECIMAL_PATTERN}"
    area_id = F.substring_index(text, ";", 1).try_cast("bigint")
    ring = F.transform(
        F.split(F.substring_index(text, ";", -1), ","),
        lambda pair: F.struct(
            F.substring_index(pair, " ", 1).try_cast("double").alias("x"),
            F.substring_index(pair, " ", -1).try_cast("double").alias("y"),
        ),
    )
    well_formed = lines.where(
        text.rlike(rf"\A{INTEGER};{point_re}(?:,{point_re}){{3,}}+\z")
    )
    return filter_without_pushdown(
        well_formed.select(area_id.alias("area"), ring.alias("ring")),
        F.col("area").isNotNull()
        & (F.get("ring", 0) == F.try_element_at("ring", F.lit(-1)))
        & F.forall("ring", lambda vertex: is_finite(vertex.x) & is_finite(vertex.y)),
    )


class _Axis(NamedTuple):
    """A grid axis of equal-width bins. Out-of-range values are clamped to the first or last bin."""

    origin: float
    step: float
    steps: int

    @classmethod
    def spanning(cls, low: float | None, high: float | None, n_bins: int) -> "_Axis":
        if low is None or not 0 < (high - low) / n_bins < math.inf:
            return cls(0.0, 1.0, 1)
        return cls(low, (high - low) / n_bins, n_bins)

    def locate(self, value: Column) -> Column:
        return F.floor(clip((value - self.origin) / self.step, 0, self.steps - 1))

    def cover(self, values: Column) -> Column:
        return F.sequence(
            self.locate(F.array_min(values)), self.locate(F.array_max(values))
        )


def _fit_grid(polygons: DataFrame) -> tuple[_Axis, _Axis]:
    """Fit a grid to the polygons' percentile bounds so outliers do not inflate the cell size."""
    n_polygons, *bounds = polygons.agg(
        F.count("*"),
        F.percentile_approx(F.array_min("ring.x"), 0.02),
        F.percentile_approx(F.array_max("ring.x"), 0.98),
        F.percentile_approx(F.array_min("ring.y"), 0.02),
        F.percentile_approx(F.array_max("ring.y"), 0.98),
    ).first()
    n_bins = min(CELLS_PER_AREA_SIDE * math.isqrt(n_polygons) + 1, MAX_CELLS_PER_SIDE)
    return _Axis.spanning(*bounds[:2], n_bins), _Axis.spanning(*bounds[2:], n_bins)


def _ring_edges(ring: Column) -> Column:
    n_edges = F.size(ring) - 1
    return F.zip_with(
        F.slice(ring, 1, n_edges),
        F.slice(ring, 2, n_edges),
        lambda start, end: F.struct(
            start.x.alias("x0"),
            start.y.alias("y0"),
            end.x.alias("x1"),
            end.y.alias("y1"),
        ),
    )


def _contains_point(edges: Column, x: Column, y: Column) -> Column:
    """Test containment by ray casting in the positive x direction, using the even-odd rule."""

    def intersects_ray(edge: Column) -> Column:
        crossing_x = edge.x0 + F.try_divide(
            (y - edge.y0) * (edge.x1 - edge.x0), edge.y1 - edge.y0
        )
        return ((edge.y0 > y) != (edge.y1 > y)) & (x < crossing_x)

    return F.size(F.filter(edges, intersects_ray)) % 2 == 1


def _index_polygons_by_cell(
    polygons: DataFrame, x_axis: _Axis, y_axis: _Axis
) -> DataFrame:
    """Return one row per polygon and bounding-box cell, with the edges in that cell's grid row."""
    grid_row = F.col("row")
    row_edges = F.filter(
        _ring_edges(F.col("ring")),
        lambda edge: grid_row.between(
            y_axis.locate(F.least(edge.y0, edge.y1)),
            y_axis.locate(F.greatest(edge.y0, edge.y1)),
        ),
    )
    return (
        polygons.withColumn("row", F.explode(y_axis.cover(F.col("ring.y"))))
        .withColumn("edges", row_edges)
        .withColumn("step", F.explode(x_axis.cover(F.col("ring.x"))))
        .select(
            (grid_row * x_axis.steps + F.col("step")).alias("_cell"), "area", "edges"
        )
    )


def tag_areas(
    rows: DataFrame, polygons: DataFrame, points: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Add a column with the containing area's id for each named (x, y) column pair in ``points``.

    If areas overlap, the lowest id is used. Unmatched or non-finite points get null.
    The input is not shuffled as long as the grid index is small enough to broadcast.
    """
    polygons = materialize(polygons.distinct(), "areas")
    x_axis, y_axis = _fit_grid(polygons)
    outlines = materialize(
        _index_polygons_by_cell(polygons, x_axis, y_axis), "outlines"
    )
    tag_func = _tag_in_place if fits_broadcast(outlines) else _tag_by_join
    for name, (x_col, y_col) in points.items():
        x, y = column(x_col), column(y_col)
        cell = F.when(
            is_finite(x) & is_finite(y),
            y_axis.locate(y) * x_axis.steps + x_axis.locate(x),
        )
        rows = tag_func(
            rows.withColumn("_cell", cell), outlines, x_col, y_col, name
        ).drop("_cell")
    return rows


def _tag_in_place(
    rows: DataFrame, outlines: DataFrame, x: str, y: str, name: str
) -> DataFrame:
    cells = outlines.groupBy("_cell").agg(
        F.collect_list(F.struct("area", "edges")).alias("_near")
    )
    containing_areas = F.transform(
        "_near",
        lambda poly: F.when(
            _contains_point(poly.edges, column(x), column(y)), poly.area
        ),
    )
    joined = rows.join(F.broadcast(cells), "_cell", "left")
    return joined.withColumn(name, F.array_min(containing_areas)).drop("_near")


def _tag_by_join(
    rows: DataFrame, outlines: DataFrame, x: str, y: str, name: str
) -> DataFrame:
    points = rows.select("_cell", column(x), column(y))
    tags = (
        lookup_join(points.distinct(), outlines, ["_cell"], "inner", keys_from=points)
        .where(_contains_point(F.col("edges"), column(x), column(y)))
        .groupBy(column(x), column(y))
        .agg(F.min("area").alias(name))
    )
    return lookup_join(rows, materialize(tags, "tags"), [x, y])
