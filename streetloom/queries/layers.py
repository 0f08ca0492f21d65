"""Importing and exporting layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, element_at

from streetloom.functions.geometry import line_length
from streetloom.plans import layers
from streetloom.queries.dataset import SRID, Dataset
from streetloom.sources.layers import unpack_features


def import_link_layer(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import GeoJSON and WKT lines and return each feature's rejection reason or geometry summary."""
    data = Dataset(spark, data_dir, out_dir)
    endpoint_columns = (
        element_at("geom", index)[axis].alias(f"{axis}{end}")
        for end, index in ((1, 1), (2, -1))
        for axis in "xy"
    )
    return layers.import_layer(data.store, data.table("layer_features"), SRID).select(
        "feature_no",
        "status",
        "link_id",
        array_size("geom").cast("long").alias("n_points"),
        *endpoint_columns,
        line_length(col("geom")).alias("length_m"),
    )


def export_nodes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export a link layer's nodes as GeoJSON and WKT points, and read both back."""
    data = Dataset(spark, data_dir, out_dir)
    return layers.export_nodes(data.store, data.layer_nodes(), SRID)


def export_segments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the repaired link layer as GeoJSON and WKT lines, and read both back."""
    data = Dataset(spark, data_dir, out_dir)
    return layers.export_segments(
        data.store, data.layer_network(dense_ids=False).segments, SRID
    )


def export_map_layers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the repaired link layer as map files with CRS metadata, and read them back."""
    data = Dataset(spark, data_dir, out_dir)
    return layers.export_map_layers(data.store, data.layer_network(), SRID)


def convert_layer_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import a line layer from files, simplify and repair it, and export the result."""
    input_dir = unpack_features(Dataset(spark, data_dir).table("layer_features"))
    return layers.convert_layer(spark, input_dir, out_dir, SRID)
