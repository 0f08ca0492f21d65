"""Command-line interface. See ``python -m streetloom --help``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from streetloom.functions.projection import WGS84, Projection
from streetloom.plans.feed import feed_to_network, folders_to_networks
from streetloom.plans.layers import convert_layer, export_segments
from streetloom.plans.loading import read_feed
from streetloom.plans.network import NetworkBuild
from streetloom.session import build_session
from streetloom.settings import (
    FEED_SETTINGS,
    LAYER_SETTINGS,
    MILLIMETRE,
    WORLD_SETTINGS,
    Settings,
)
from streetloom.sources.feed_files import FeedFolders
from streetloom.sources.layers import FORMATS
from streetloom.sources.schemas import DEFAULT_SCHEMAS, parse_schema
from streetloom.sources.store import TableStore
from streetloom.sources.tables import as_lines, as_links

_COMMANDS = {
    "feed": "store the GTFS feed in the folder INPUT and build its network",
    "feeds": "build one network for each folder of GTFS files under INPUT; without --srid, each in its own zone",
    "shapes": "build a network from a Parquet table of GTFS shape points",
    "lines": "build a network from a Parquet table of lines (line_id, geom)",
    "links": "repair a Parquet table of links (link_id, x1, y1, x2, y2)",
    "layer": "clean the line features in INPUT/geojson and INPUT/wkt, and export nodes and segments",
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("streetloom").setLevel(logging.INFO)
    _run(SparkSession.getActiveSession() or build_session(), args, _settings(args))


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("input")
    common.add_argument("output", help="the folder for the network and its stages")
    common.add_argument("--snap", type=float, default=LAYER_SETTINGS.snap)
    common.add_argument(
        "--duplicate-radius", type=float, default=LAYER_SETTINGS.duplicate_radius
    )
    common.add_argument(
        "--split", choices=["nearest", "chain"], default=LAYER_SETTINGS.split
    )
    common.add_argument(
        "--cluster-radius", type=float, help="merge link ends this close into one node"
    )
    common.add_argument(
        "--merge",
        action="store_true",
        help="join lines end to end before chopping them",
    )
    common.add_argument(
        "--export",
        choices=FORMATS,
        help="also write the segments as features in this format",
    )

    parser = argparse.ArgumentParser(
        prog="streetloom", description="Street networks from transit feeds and layers."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, summary in _COMMANDS.items():
        command = subparsers.add_parser(
            name, parents=[common], help=summary, description=summary
        )
        command.add_argument(
            "--srid",
            type=int,
            required=name != "feeds",
            help="EPSG code of the map units",
        )
        if name != "layer":
            command.add_argument(
                "--name", default="network", help="the name of the output table"
            )
        if name in ("feed", "feeds", "shapes"):
            command.add_argument("--source-srid", type=int, default=WGS84)
            command.add_argument(
                "--margin",
                type=float,
                default=0.0,
                help="degrees to accept beyond the UTM zone",
            )
        if name in ("shapes", "lines", "links"):
            command.add_argument(
                "--resume",
                action="store_true",
                help="reuse the stages of an earlier --resume run",
            )
        if name in ("feed", "feeds"):
            command.add_argument(
                "--schema",
                nargs=2,
                action="append",
                default=[],
                metavar=("TABLE", "COLUMNS"),
            )
    return parser


def _settings(args: argparse.Namespace) -> Settings:
    if args.srid is None:
        settings = WORLD_SETTINGS
    elif "source_srid" in args:
        settings = replace(
            FEED_SETTINGS,
            projection=Projection(args.source_srid, args.srid, args.margin),
        )
    else:
        settings = LAYER_SETTINGS.in_srid(args.srid)
    if args.cluster_radius is not None:
        settings = replace(
            settings,
            collapse="cluster",
            cluster_radius=args.cluster_radius,
            tie=MILLIMETRE,
        )
    return replace(
        settings,
        **{
            name: vars(args)[name]
            for name in ("snap", "duplicate_radius", "split", "merge")
        },
    )


def _run(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> None:
    if args.command == "layer":
        convert_layer(
            spark,
            args.input,
            args.output,
            args.srid,
            settings,
            args.export or FORMATS[0],
        )
        return
    store = TableStore(spark, args.output)
    network = _build_network(store, args, settings)
    if args.export:
        properties = [
            name
            for name in ("feed_name", "srid", "link_id", "segment_id")
            if name in network.columns
        ]
        export_segments(store, network, args.srid, [args.export], properties)


def _build_network(
    store: TableStore, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    spark = store.spark
    if "schema" in args:
        schemas = {
            **DEFAULT_SCHEMAS,
            **{table: parse_schema(columns) for table, columns in args.schema},
        }
        if args.command == "feeds":
            return folders_to_networks(
                store, FeedFolders(spark, args.input, schemas), args.name, settings
            )
        feed = read_feed(spark, args.input, schemas)
        return feed_to_network(
            store, feed, args.source_srid, args.srid, args.name, settings
        )
    build = NetworkBuild(store, settings, resume=args.resume)
    table = spark.read.parquet(args.input)
    if args.command == "shapes":
        return build.from_shapes(table, args.name)
    if args.command == "lines":
        return build.from_lines(as_lines(table), args.name)
    return build.from_links(as_links(table), args.name)
