"""Shape geometry and data quality queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streetloom.analysis import feed_quality, variants
from streetloom.functions.projection import project_to_local_utm
from streetloom.operators.lines import line_vertices, measure_lines
from streetloom.plans import feed
from streetloom.queries.dataset import PROJECTION, TILE_METRES, Dataset
from streetloom.settings import FEED_SETTINGS


def build_route_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write projected shapes, stops and route lines, and return the line vertices."""
    dataset = Dataset(spark, data_dir, out_dir)
    lines = feed.add_geometry(
        dataset.build(FEED_SETTINGS), dataset.feed("shapes", "stops")
    )
    return line_vertices(lines, ["line_id"]).withColumnRenamed("line_id", "shape_id")


def bus_route_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the route lines used by bus trips, and return each line's point count and length."""
    dataset = Dataset(spark, data_dir, out_dir)
    lines = feed.store_route_type_lines(
        dataset.build(FEED_SETTINGS), dataset.feed("shapes", "trips", "routes")
    )
    return measure_lines(lines, ["line_id"]).withColumnRenamed("line_id", "shape_id")


def project_shape_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each shape point into its local UTM zone, to help choose an SRID and detect outliers."""
    return project_to_local_utm(
        Dataset(spark, data_dir).table("shapes"), *feed.DEGREE_COLUMNS["shapes"]
    )


def shape_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each shape for dropped points, ambiguous ordering, repeated points and large gaps."""
    return feed_quality.profile_shape_quality(
        Dataset(spark, data_dir).table("shapes"), PROJECTION
    )


def duplicate_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shapes with different ids but identical geometry, in either direction."""
    return variants.find_duplicate_shapes(
        Dataset(spark, data_dir).table("shapes"), PROJECTION
    )


def similar_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shape pairs whose link sets have a Jaccard similarity of at least 0.7, such as short turns and branches."""
    return variants.find_similar_shapes(
        Dataset(spark, data_dir).table("shapes"), PROJECTION, threshold=0.7
    )


def street_layer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each shape lies within 5 m of an external street layer."""
    dataset = Dataset(spark, data_dir)
    return feed_quality.compute_street_coverage(
        dataset.table("shapes"), dataset.links, PROJECTION, reach=5.0
    )


def approx_links_per_tile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct link count per 1 km tile, to preview a feed's size after deduplication."""
    return feed_quality.estimate_links_per_tile(
        Dataset(spark, data_dir).table("shapes"), PROJECTION, TILE_METRES
    )


def link_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of raw link length, for comparison with the build tolerances."""
    shapes = Dataset(spark, data_dir).table("shapes")
    return feed_quality.link_length_quantiles(
        shapes, PROJECTION, percents=(1, 5, 25, 50, 75, 95, 99)
    )
