"""Import, clean and export external line layers."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from streetloom.functions.geometry import ENDS
from streetloom.functions.projection import WGS84, is_on_grid, to_degrees
from streetloom.plans.network import Network, NetworkBuild
from streetloom.runtime import materialize, run_concurrently, scratch_scope
from streetloom.settings import LAYER_SETTINGS, Settings
from streetloom.sources.layers import (
    FORMATS,
    POINT,
    SEGMENT,
    Geometry,
    export_collections,
    export_layer,
    validate_features,
    read_export,
    read_feature_files,
)
from streetloom.sources.store import TableStore
from streetloom.sources.tables import as_lines, as_parts, read_lines

_NODE = Geometry(POINT.name, SEGMENT.points[:1])


def lines_to_network(
    store: TableStore,
    table: str,
    output: str,
    srid: int,
    settings: Settings = LAYER_SETTINGS,
) -> DataFrame:
    """Build and store the network ``output`` from the catalog table ``table``, whose lines are in ``srid``."""
    return NetworkBuild(store, settings.in_srid(srid)).from_lines(
        read_lines(store.spark, table), output
    )


def table_to_network(
    store: TableStore,
    table: str,
    output: str,
    srid: int,
    id_column: str | None = None,
    settings: Settings = LAYER_SETTINGS,
) -> DataFrame:
    """Build the network ``output`` from any table of lines or multi-lines.

    ``table`` is resolved in the store first, then in the catalog. Each segment carries its source ``part_no``, and
    the value of ``id_column`` if one is given.
    """
    source = (
        store.read(table)
        if "`" not in table and store.info(table)
        else store.spark.table(table)
    )
    build = NetworkBuild(store, settings.in_srid(srid))
    source_id_columns = [col("line_id.id").alias(id_column)] if id_column else []
    with scratch_scope():
        segments = build.with_origin(
            build.number_segments(
                build.network_of(materialize(as_parts(source, id_column)))
            )
        )
        part_no = col("line_id.part_no").cast("long").alias("part_no")
        rows = segments.select(
            "link_id", *source_id_columns, part_no, "segment_id", "new_id", *ENDS
        )
        return store.write(output, rows, srid=srid)


def import_layer(store: TableStore, features: DataFrame, srid: int) -> DataFrame:
    """Overwrite the tables ``links`` and ``rejected_features``, and return every feature with its validation status."""
    validated = validate_features(features)
    loaded = validated.filter("status = 'loaded'").select("link_id", "geom")
    rejected = validated.filter("status != 'loaded'").select(
        *features.columns, "status"
    )
    run_concurrently(
        store.spark,
        [
            partial(store.write, "links", loaded, srid=srid),
            partial(store.write, "rejected_features", rejected),
        ],
    )
    return validated


def export_nodes(
    store: TableStore, nodes: DataFrame, srid: int, formats: Sequence[str] = FORMATS
) -> DataFrame:
    """Overwrite the point features ``nodes_<format>`` and return them as read back, with their ``file_format``."""
    rows = nodes.withColumnRenamed("node_id", "node_idx")
    return _export(store, "nodes", rows, POINT, ["node_idx"], srid, formats)


def export_segments(
    store: TableStore,
    segments: DataFrame,
    srid: int,
    formats: Sequence[str] = FORMATS,
    properties: Sequence[str] = ("link_id", "segment_id"),
) -> DataFrame:
    """Overwrite the line features ``segments_<format>`` and return them as read back, with their ``file_format``."""
    rows = segments.select(*properties, *ENDS)
    if len(formats) > 1:
        rows = materialize(rows)
    return _export(store, "segments", rows, SEGMENT, properties, srid, formats)


def export_map_layers(store: TableStore, network: Network, srid: int) -> DataFrame:
    """Export nodes and segments as georeferenced GeoJSON files for GIS software, in both ``srid`` and WGS84.

    The folders are ``nodes_<srid>``, ``segments_<srid>`` and the same with 4326. Features too far outside the zone
    to convert to WGS84 are listed in ``<layer>_without_degrees``. Returns the features as read back from the files.
    """
    layers = {
        "nodes": (
            network.nodes.selectExpr("node_id AS node_idx", "x AS x1", "y AS y1"),
            _NODE,
            ["node_idx"],
        ),
        "segments": (materialize(network.segments), SEGMENT, ["link_id", "segment_id"]),
    }

    def export(layer: str, target_srid: int) -> DataFrame:
        rows, geometry, properties = layers[layer]
        if target_srid != srid:
            in_bounds = reduce(
                and_, (is_on_grid(*point, srid) for point in geometry.points)
            )
            store.write(
                f"{layer}_without_degrees", rows.filter(~in_bounds).select(*properties)
            )
            store.warn_if_any(
                f"{layer}_without_degrees",
                f"{layer} lie too far outside their zone to have degrees",
            )
            rows = reduce(
                lambda df, point: to_degrees(df, *point, srid),
                geometry.points,
                rows.filter(in_bounds),
            )
        features = export_collections(
            store, f"{layer}_{target_srid}", rows, geometry, properties, target_srid
        )
        return features.withColumns(
            {"layer_name": lit(layer), "feature_id": col(properties[-1]).cast("string")}
        )

    exports = run_concurrently(
        store.spark,
        [
            partial(export, layer, target_srid)
            for layer in layers
            for target_srid in (srid, WGS84)
        ],
    )
    features = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), exports)
    return features.select("layer_name", "srid", "feature_id", *ENDS)


def convert_layer(
    spark: SparkSession,
    input_folder: str,
    output_folder: str | None,
    srid: int,
    settings: Settings = LAYER_SETTINGS,
    file_format: str = "geojson",
) -> DataFrame:
    """Import a layer from files, simplify and repair it, and export its nodes and segments.

    Returns the exported segments. Each keeps the imported id of its line as ``source_link_id``.
    """
    store = TableStore(spark, output_folder)
    import_layer(store, read_feature_files(spark, input_folder), srid)
    build = NetworkBuild(store, settings.in_srid(srid))
    network = build.network_of(as_lines(store.read("links"), "link_id"))
    segments = build.with_origin(network.segments).withColumnRenamed(
        "line_id", "source_link_id"
    )
    exported, _, _ = run_concurrently(
        spark,
        [
            partial(
                export_segments,
                store,
                segments,
                srid,
                [file_format],
                ["link_id", "source_link_id", "segment_id"],
            ),
            partial(export_nodes, store, network.nodes, srid, [file_format]),
            partial(build.report_dropped, network.dropped),
        ],
    )
    return exported.drop("file_format")


def _export(
    store: TableStore,
    name: str,
    rows: DataFrame,
    geometry: Geometry,
    properties: Sequence[str],
    srid: int,
    formats: Sequence[str],
) -> DataFrame:
    def export(file_format: str) -> DataFrame:
        table = f"{name}_{file_format}"
        export_layer(store, table, rows, geometry, properties, file_format, srid)
        return read_export(store, table).select(
            lit(file_format).alias("file_format"), "*"
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(store.spark, [partial(export, fmt) for fmt in formats]),
    )
