"""Splitting shapes into links scales by adding partitions while keeping partition size constant."""

from __future__ import annotations

from streetloom.operators.shapes import shape_links
from streetloom.settings import FEED_SETTINGS
from tests.helpers import SHAPES_SCHEMA, create_df, get_shuffles, session_with_limits


def test_partition_count_scales_with_point_count(spark):
    session = session_with_limits(spark, taskRows=5)
    min_shapes = spark.sparkContext.defaultParallelism + 9
    for n_shapes in (min_shapes, 2 * min_shapes):
        points = [
            (str(shape), 45 + n / 100, -75.0, n)
            for shape in range(n_shapes)
            for n in range(5)
        ]
        links = shape_links(
            create_df(session, points, SHAPES_SCHEMA), FEED_SETTINGS.projection
        )
        assert get_shuffles(links) == [("shape_id", n_shapes)]
        assert links.count() == 4 * n_shapes
