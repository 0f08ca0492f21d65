"""Build street networks from transit feeds. A feed is a mapping from table name to DataFrame."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    create_map,
    lit,
    spark_partition_id,
    struct,
    to_json,
    try_element_at,
    when,
)

from streetloom.analysis.feed_quality import choose_srids, count_excluded_points
from streetloom.analysis.timetable import trip_arrivals
from streetloom.functions.projection import WGS84, PerRowUtmProjection, Projection
from streetloom.functions.times import (
    TIME_PATTERN,
    seconds_to_interval,
    parse_time_seconds,
)
from streetloom.operators.shapes import BUS, filter_shapes_by_route_type
from streetloom.operators.skew import lookup_small
from streetloom.plans.loading import FEED_KEY, load_feeds_atomically
from streetloom.plans.network import NetworkBuild
from streetloom.runtime import materialize, run_concurrently, scratch_scope
from streetloom.settings import FEED_SETTINGS, Settings
from streetloom.sources.feed_files import FeedFolders
from streetloom.sources.store import TableStore

Feed = Mapping[str, DataFrame]

ARRIVALS_VIEW = "trip_arrivals"
TIME_COLUMNS = ("arrival_time", "departure_time", "start_time", "end_time")

# Lookup columns for each table. Sorting Parquet by them lets lookups skip files and row groups.
# The date column of calendar_dates may have either name.
LOOKUP_KEYS = {
    "calendar_dates": ("date", "service_date"),
    "routes": ("route_type",),
    "trips": ("route_id", "trip_id"),
    "stop_times": ("trip_id", "arrival_time"),
    "stops": ("stop_id",),
}

DEGREE_COLUMNS = {
    "shapes": ("shape_pt_lat", "shape_pt_lon"),
    "stops": ("stop_lat", "stop_lon"),
}


def feed_to_network(
    store: TableStore,
    feed: Feed,
    source_srid: int,
    target_srid: int,
    output: str,
    settings: Settings = FEED_SETTINGS,
) -> DataFrame:
    """Store a feed with its geometry, and build the network ``output`` from its shapes.

    The feed's tables are committed atomically before the network build starts.
    """
    if output in feed:
        raise ValueError(
            f"the output cannot take the name of the feed's table {output!r}"
        )
    projection = Projection(source_srid, target_srid, settings.projection.margin)
    build = NetworkBuild(store, replace(settings, projection=projection))
    with store.transaction():
        lines, _ = run_concurrently(
            store.spark,
            [partial(add_geometry, build, feed), partial(store_feed, store, feed)],
        )
    return build.from_lines(lines, output)


def add_geometry(build: NetworkBuild, feed: Feed) -> DataFrame:
    """Store ``projected_shapes``, ``projected_stops`` and ``route_lines`` in the build's SRID, and return the lines."""
    store = build.store
    projection = build.settings.projection
    point_jobs = (
        partial(store_points, store, table, feed[table], projection)
        for table in DEGREE_COLUMNS
    )
    with store.transaction():
        return run_concurrently(
            store.spark, [partial(build.route_lines, feed["shapes"]), *point_jobs]
        )[0]


def route_type_network(
    store: TableStore,
    feed: Feed,
    output: str,
    route_type: int = BUS,
    settings: Settings = FEED_SETTINGS,
) -> DataFrame:
    """Build the network ``output`` from the shapes of one route type. Metro, rail and ferries do not follow streets."""
    build = NetworkBuild(store, settings)
    return build.from_lines(store_route_type_lines(build, feed, route_type), output)


def store_route_type_lines(
    build: NetworkBuild, feed: Feed, route_type: int = BUS
) -> DataFrame:
    """Store the lines of one route type as ``bus_route_lines`` or ``type_<number>_route_lines``."""
    shapes = filter_shapes_by_route_type(
        feed["shapes"], feed["trips"], feed["routes"], route_type
    )
    return build.route_lines(
        shapes,
        "bus_route_lines" if route_type == BUS else f"type_{route_type}_route_lines",
    )


def folders_to_networks(
    store: TableStore,
    folders: FeedFolders,
    output: str,
    settings: Settings = FEED_SETTINGS,
    srids: Mapping[str, int] | None = None,
) -> DataFrame:
    """Load multiple feeds and build a separate network for each, all in one set of jobs.

    Rejected feeds are listed in ``rejected_feeds`` and produce no segments. In every table, only the rows of the
    feeds in ``folders`` are replaced, and all tables are committed atomically.

    With ``WORLD_SETTINGS`` each feed is built in its own UTM zone, which ``srids`` can override by feed name.
    Every row with geometry then has an ``srid``, and ``feed_zones`` records how many points were excluded from each
    feed and which feeds have no zone.
    """
    projection = settings.projection
    has_per_feed_zones = isinstance(projection, PerRowUtmProjection)
    if srids and not has_per_feed_zones:
        raise ValueError("SRIDs for single feeds need settings with own zones")
    with store.transaction(), scratch_scope():
        report = load_feeds_atomically(store, folders)
        replace_feeds = partial(store.merge, on=FEED_KEY, replaced=report)
        shapes, stops = (
            store.read_keys(table, report.select(*FEED_KEY)) for table in DEGREE_COLUMNS
        )
        jobs = [
            partial(
                replace_feeds,
                "rejected_feeds",
                report.filter("NOT loaded").select(*FEED_KEY).distinct(),
            )
        ]
        if has_per_feed_zones:
            zones = materialize(_resolve_feed_srids(report, shapes, srids or {}))
            zone_stats = zones.join(
                count_excluded_points(shapes, zones, FEED_KEY, projection).drop("srid"),
                FEED_KEY,
                "left",
            )
            jobs.append(
                partial(
                    replace_feeds,
                    "feed_zones",
                    zone_stats.fillna(0, ["n_points", "n_outside"]),
                )
            )
            shapes, stops = (
                lookup_small(rows, zones, FEED_KEY) for rows in (shapes, stops)
            )

        staging_store = TableStore(store.spark, (store.root / "stages").uri)
        build = NetworkBuild(
            staging_store,
            settings,
            by=[*FEED_KEY, "srid"] if has_per_feed_zones else FEED_KEY,
        )
        lines = build.route_lines(shapes)
        replace_geometry = partial(replace_feeds, srid=projection.target_srid)
        jobs += [
            partial(replace_geometry, "route_lines", lines),
            partial(
                replace_geometry,
                "projected_stops",
                projection.apply(stops, *DEGREE_COLUMNS["stops"]),
            ),
            lambda: replace_geometry(
                output, build.number_segments(build.network_of(lines))
            ),
        ]
        return run_concurrently(store.spark, jobs)[-1]


def store_points(
    store: TableStore, table: str, rows: DataFrame, projection: Projection
) -> DataFrame:
    """Store ``shapes`` or ``stops`` as ``projected_<table>``, with projected coordinates where available."""
    points = projection.apply(rows, *DEGREE_COLUMNS[table])
    return store.write(f"projected_{table}", points, srid=projection.target_srid)


def store_feed(store: TableStore, feed: Feed) -> dict[str, DataFrame]:
    """Overwrite the stored copy of a feed, keeping every input row, and return the stored tables.

    Time strings are converted to intervals. Unparseable values become null, and their rows are listed in
    ``unreadable_times``. The view ``trip_arrivals`` is registered over the stored tables.
    """
    jobs = {
        table: partial(store.write, table, _prepare_table(table, rows))
        for table, rows in feed.items()
    }
    invalid_times = [
        _find_invalid_times(table, rows)
        for table, rows in feed.items()
        if _string_time_columns(rows)
    ]
    if invalid_times:
        jobs["unreadable_times"] = partial(
            store.write,
            "unreadable_times",
            reduce(DataFrame.unionByName, invalid_times),
        )
    with store.transaction():
        stored = dict(zip(jobs, run_concurrently(store.spark, jobs.values())))
    if {"trips", "stop_times"} <= stored.keys():
        publish_arrivals(stored["trips"], stored["stop_times"])
    return {table: stored[table] for table in feed}


def publish_arrivals(
    trips: DataFrame, stop_times: DataFrame, view: str = ARRIVALS_VIEW
) -> DataFrame:
    """Register and return a temporary view of every scheduled arrival with its trip's route and service."""
    trip_arrivals(trips, stop_times).createOrReplaceTempView(view)
    return trips.sparkSession.table(view)


def _resolve_feed_srids(
    report: DataFrame, shapes: DataFrame, overrides: Mapping[str, int]
) -> DataFrame:
    """Return the ``srid`` of every loaded feed, or null for a feed with no valid points and no override."""
    map_args = (
        lit(value)
        for name, srid in overrides.items()
        for value in (name, Projection(WGS84, srid).target_srid)
    )
    override_srid = (
        try_element_at(create_map(*map_args), col("feed_name"))
        if overrides
        else lit(None)
    )
    feeds = (
        report.filter("loaded")
        .select(*FEED_KEY)
        .distinct()
        .join(choose_srids(shapes, FEED_KEY), FEED_KEY, "left")
    )
    return feeds.withColumn("srid", coalesce(override_srid, "srid"))


def _string_time_columns(rows: DataFrame) -> list[str]:
    return [
        name
        for name, dtype in rows.dtypes
        if name in TIME_COLUMNS and dtype == "string"
    ]


def _prepare_table(table: str, rows: DataFrame) -> DataFrame:
    keys = [name for name in LOOKUP_KEYS.get(table, ()) if name in rows.columns]
    time_columns = _string_time_columns(rows)
    # Times are shuffled as whole seconds, which compress better than the microseconds of an interval.
    ordered = _range_partition_and_sort(
        rows.withColumns(
            {name: parse_time_seconds(col(name)) for name in time_columns}
        ),
        keys,
    )
    return ordered.withColumns(
        {name: seconds_to_interval(col(name)) for name in time_columns}
    )


def _range_partition_and_sort(rows: DataFrame, keys: list[str]) -> DataFrame:
    if not keys:
        return rows
    # With a single partition, a local sort is also a global sort.
    if rows.rdd.getNumPartitions() <= 1:
        return rows.sortWithinPartitions(*keys)
    # The source partition id breaks ties, so that the rows of a hot key are spread across adjacent files.
    partitioned = rows.withColumn("_source", spark_partition_id()).repartitionByRange(
        *keys, "_source"
    )
    return partitioned.drop("_source").sortWithinPartitions(*keys)


def _find_invalid_times(table: str, rows: DataFrame) -> DataFrame:
    invalid_columns = [
        when(~col(name).rlike(TIME_PATTERN), name)
        for name in _string_time_columns(rows)
    ]
    return rows.filter(coalesce(*invalid_columns).isNotNull()).select(
        lit(table).alias("table_name"),
        array_compact(array(*invalid_columns)).alias("column_names"),
        to_json(struct("*")).alias("row"),
    )
