"""Building and storing networks."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import suppress
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from streetloom.analysis import routes
from streetloom.functions.geometry import ENDS
from streetloom.operators.merging import compute_chain_positions
from streetloom.plans import catalog, feed, layers
from streetloom.plans.network import BuildStopped, NetworkBuild
from streetloom.queries.dataset import (
    OUTPUT,
    PROJECTION,
    ROUTE_LAYER,
    SRID,
    WORLD_FILES,
    Dataset,
)
from streetloom.runtime import materialize, run_concurrently
from streetloom.settings import (
    FEED_SETTINGS,
    LAYER_SETTINGS,
    MILLIMETRE,
    WORLD_SETTINGS,
)


def feed_to_network(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and store a street network from a transit feed, with routes sharing one line per street."""
    data = Dataset(spark, data_dir, out_dir)
    return feed.feed_to_network(
        data.store, data.feed(), PROJECTION.source_srid, SRID, OUTPUT
    )


def feed_folders_to_networks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and store one network per CSV feed folder, skipping feeds with invalid records."""
    data = Dataset(spark, data_dir, out_dir)
    return feed.folders_to_networks(data.store, data.feed_folders(), OUTPUT)


def feed_networks_in_own_zones(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    srids: Mapping[str, int] | None = None,
) -> DataFrame:
    """Build networks for worldwide feeds in one run, each in its local UTM zone unless overridden in ``srids``."""
    data = Dataset(spark, data_dir, out_dir)
    return feed.folders_to_networks(
        data.store,
        data.feed_folders(archive=WORLD_FILES),
        OUTPUT,
        WORLD_SETTINGS,
        srids,
    )


def publish_city_database(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, city: str = "city"
) -> DataFrame:
    """Publish a feed and its network as the database ``city``, and list the objects visible to a new session."""
    data = Dataset(spark, data_dir, out_dir)
    catalog.publish_city(data.store, data.feed(), city, OUTPUT, SRID)
    return materialize(catalog.describe_database(spark.newSession(), city), spark)


def bus_network(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the network from bus routes only, since other modes do not follow streets."""
    data = Dataset(spark, data_dir, out_dir)
    return feed.route_type_network(
        data.store, data.feed("shapes", "trips", "routes"), OUTPUT
    )


def resume_network_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a network in two runs: stop after link simplification, then resume from that checkpoint."""
    data = Dataset(spark, data_dir, out_dir)
    shapes = data.table("shapes")
    with suppress(BuildStopped):
        NetworkBuild(
            data.store, FEED_SETTINGS, resume=True, stop_after="surviving_links"
        ).from_shapes(shapes, OUTPUT)
    return NetworkBuild(data.store, FEED_SETTINGS, resume=True).from_shapes(
        shapes, OUTPUT
    )


def lines_to_network(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and store a network from a named table of projected lines, without requiring a feed."""
    data = Dataset(spark, data_dir, out_dir)
    return layers.lines_to_network(data.store, data.view("line_layer"), OUTPUT, SRID)


def multilines_to_network(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a network from stored per-route multi-lines, tagging each segment with its route ID and part number."""
    data = Dataset(spark, data_dir, out_dir)
    data.store.write(
        ROUTE_LAYER,
        routes.collect_route_lines(data.route_lines(), data.table("trips")),
        srid=SRID,
    )
    return layers.table_to_network(
        data.store, ROUTE_LAYER, OUTPUT, SRID, "route_id", FEED_SETTINGS
    )


def chop_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split lines into numbered two-point links, retaining the source line ID and position."""
    data = Dataset(spark, data_dir, out_dir)
    return data.build().chop(data.lines)


def simplify_links(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split lines into links and remove exact and near duplicates."""
    data = Dataset(spark, data_dir, out_dir)
    return data.build().simplify(data.lines).select("link_id", *ENDS)


def simplify_merged_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge lines end to end before simplifying, so that a street's links have a consistent direction."""
    data = Dataset(spark, data_dir, out_dir)
    build = data.build(replace(LAYER_SETTINGS, merge=True))
    return build.with_origin(build.simplify(data.lines)).select(
        "link_id", "line_id", *ENDS
    )


def repair_topology(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split links at nearby nodes and deduplicate segments by node pair."""
    data = Dataset(spark, data_dir, out_dir)
    return data.build().from_links(data.links, OUTPUT)


def repair_topology_chain(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Repair topology by splitting each link at consecutive nodes, which never leaves a gap."""
    data = Dataset(spark, data_dir, out_dir)
    return data.build(replace(LAYER_SETTINGS, split="chain")).from_links(
        data.links, OUTPUT
    )


def repair_topology_clustered(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Repair topology, clustering endpoints within 1 m of each other into a single junction."""
    data = Dataset(spark, data_dir, out_dir)
    return data.build(
        replace(LAYER_SETTINGS, collapse="cluster", tie=MILLIMETRE)
    ).from_links(data.links, OUTPUT)


def stage_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the rows at each build stage to show where lines and links are merged or deduplicated."""
    data = Dataset(spark, data_dir, out_dir)
    build, lines = data.build(), data.lines
    network, chain_positions = run_concurrently(
        spark, [lambda: build.network_of(lines), lambda: compute_chain_positions(lines)]
    )
    stages = {
        "lines": chain_positions,
        "merged_lines": chain_positions.filter("line_id = merged_id"),
        **{
            name: data.store.read(name)
            for name in ("raw_links", "distinct_links", "surviving_links", "nodes")
        },
        "segments": network.pieces,
        "final_segments": network.segments,
    }
    counts = (
        df.agg(lit(stage).alias("stage"), count("*").alias("n"))
        for stage, df in stages.items()
    )
    return reduce(DataFrame.unionByName, counts)
