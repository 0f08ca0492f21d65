"""Check each built-in query on the sample tables against reference SQL or its accuracy guarantees."""

from __future__ import annotations

import inspect
import pkgutil
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import numpy as np
import pyarrow as pa
import pytest

from streetloom import queries
from streetloom.queries import common_sql as sql
from streetloom.queries import feeds_sql, links_sql, shapes_sql, timetable_sql
from tests.helpers import assert_same_table

MODULES = {
    name: import_module(f"{queries.__name__}.{name}")
    for _, name, _ in pkgutil.iter_modules(queries.__path__)
}

# Maps each query name to its function, <module>.<name>, and its reference SQL, <module>_sql.<NAME>, if defined.
QUERIES = {
    name: (function, getattr(MODULES.get(f"{module_name}_sql"), name.upper(), None))
    for module_name, module in MODULES.items()
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and "data_dir" in inspect.signature(function).parameters
}


def parametrize_queries(*names: str):
    """Run the test once per named query, passing the query's output as ``result``."""
    return pytest.mark.parametrize("result", names, indirect=True)


@pytest.fixture(scope="module")
def started(request, spark, data_dir):
    """Yield futures for the selected queries, run concurrently because one query leaves most cores idle on small data."""
    names = [
        item.callspec.params["result"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(
            lambda query: query(spark, data_dir).toArrow(), QUERIES[name][0]
        )
        for name in names
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, started):
    return started[request.param].result()


@parametrize_queries(*(name for name, (_, statement) in QUERIES.items() if statement))
def test_query_matches_reference_sql(request, result, duck):
    _, statement = QUERIES[request.node.callspec.params["result"]]
    assert_same_table(result, duck.sql(statement).to_arrow_table())


@parametrize_queries("feed_folders_to_networks")
def test_feed_networks_match_standalone_builds(result, duck):
    loaded_feeds = duck.sql(
        f"SELECT DISTINCT feed_name FROM ({feeds_sql.LOAD_FEEDS}) WHERE loaded"
    ).fetchall()
    network_queries = (
        sql.query(
            feeds_sql.checked_records(),
            f"""shape_rows(shape_id, shape_pt_lat, shape_pt_lon, shape_pt_sequence) AS (
                SELECT fields[1], fields[2]::FLOAT, fields[3]::FLOAT, fields[4]::INTEGER
                FROM checked WHERE table_name = 'shapes' AND feed_name = '{feed}')""",
            sql.FEED_NETWORK,
            f"SELECT '{feed}' AS feed_name, link_id, segment_id, new_id, x1, y1, x2, y2 FROM segments",
        )
        for (feed,) in loaded_feeds
    )
    assert_same_table(
        result,
        duck.sql(
            " UNION ALL ".join(f"({query})" for query in network_queries)
        ).to_arrow_table(),
    )


@parametrize_queries("feed_networks_in_own_zones")
def test_networks_in_per_feed_utm_zones_match_reference_sql(result, duck):
    projected_points_sql = sql.query(
        feeds_sql.checked_records(archive="world_feed_files"),
        feeds_sql.ZONED_POINTS,
        f"""FROM {sql.with_utm_coordinates("zoned", srid="if(is_kept, srid, NULL)")}
        WHERE is_kept AND feed_name NOT IN (SELECT feed_name FROM checked WHERE reason IS NOT NULL)""",
    )
    duck.execute(f"CREATE OR REPLACE TEMP TABLE world_points AS {projected_points_sql}")
    network_queries = (
        sql.query(
            f"""vertices AS (
                SELECT shape_id AS line_id, row_number() OVER (ORDER BY seq NULLS LAST, lat, lon) AS pos, x, y
                FROM world_points WHERE feed_name = '{feed}')""",
            *(sql.chopped(), sql.SIMPLIFIED, sql.held(), sql.nearest_cuts(0.001)),
            f"SELECT '{feed}' AS feed_name, {srid} AS srid, link_id, segment_id, new_id, x1, y1, x2, y2 FROM segments",
        )
        for feed, srid in duck.sql(
            "SELECT DISTINCT feed_name, srid FROM world_points"
        ).fetchall()
    )
    assert_same_table(
        result,
        pa.concat_tables(duck.sql(query).to_arrow_table() for query in network_queries),
    )


@parametrize_queries("export_map_layers")
def test_exported_map_layers_round_trip_in_both_coordinate_systems(result, duck):
    features_sql = """SELECT 'nodes' AS layer_name, node_id::VARCHAR AS feature_id, x AS x1, y AS y1, NULL AS x2, NULL AS y2
        FROM nodes UNION ALL SELECT 'segments', segment_id, x1, y1, x2, y2 FROM segments"""
    expected = duck.sql(sql.query(sql.LAYER_NETWORK, features_sql)).to_arrow_table()
    duck.register("exported", result)
    assert_same_table(
        duck.sql(
            "SELECT * EXCLUDE (srid) FROM exported WHERE srid = 32618"
        ).to_arrow_table(),
        expected,
    )
    wgs84_sql = "(SELECT layer_name, feature_id, x1 a, y1 b, x2 c, y2 d FROM exported WHERE srid = 4326)"
    utm_sql = sql.with_utm_coordinates(
        sql.with_utm_coordinates(wgs84_sql, "b", "a", "x1", "y1", "32618"),
        "d",
        "c",
        "x2",
        "y2",
        "32618",
    )
    assert_same_table(
        duck.sql(f"SELECT * EXCLUDE (a, b, c, d) FROM {utm_sql}").to_arrow_table(),
        expected,
    )


@parametrize_queries("approx_links_per_tile")
def test_approx_distinct_links_per_tile_are_within_tolerance(result, duck):
    counts_sql = """SELECT floor((x1 + x2) / 2000)::BIGINT AS tile_x, floor((y1 + y2) / 2000)::BIGINT AS tile_y,
                       count(*) AS n, count(DISTINCT [lat1, lon1, lat2, lon2]) AS exact FROM steps GROUP BY ALL"""
    tiles = result.to_pandas().merge(
        duck.sql(sql.query(sql.SHAPES, counts_sql)).df(), "outer"
    )
    assert (tiles.n_raw == tiles.n).all()
    assert (
        abs(tiles.approx_distinct - tiles.exact) <= np.maximum(3, 0.05 * tiles.exact)
    ).all()


@parametrize_queries("link_length_quantiles")
def test_length_quantiles_are_within_rank_tolerance(result, duck):
    lengths = (
        duck.sql(sql.query(sql.SHAPES, "SELECT length_m FROM steps")).df().length_m
    )
    assert len(result) == 7
    for pct, n_links, length in result.to_pandas().itertuples(index=False):
        assert n_links == len(lengths)
        assert (lengths < length - 0.001).sum() <= (pct + 0.1) / 100 * n_links + 1
        assert (lengths > length + 0.001).sum() <= (100.1 - pct) / 100 * n_links + 1


@parametrize_queries("approx_stop_service")
def test_stop_service_estimates_are_within_tolerance(result, duck):
    arrivals = duck.sql(
        f"SELECT stop_id, trip_id, {sql.time_to_seconds('arrival_time')} AS secs FROM stop_times"
    ).df()
    estimates = result.to_pandas().set_index("stop_id")
    assert sorted(estimates.index) == sorted(set(arrivals.stop_id.dropna()))
    for stop_id, stop_arrivals in arrivals.groupby("stop_id"):
        (n_calls, n_trips, median), secs = (
            estimates.loc[stop_id],
            stop_arrivals.secs.dropna(),
        )
        assert n_calls == len(stop_arrivals)
        assert n_trips == pytest.approx(
            stop_arrivals.trip_id.nunique(), rel=0.05, abs=3
        )
        assert np.isnan(median) == secs.empty
        assert max((secs < median).sum(), (secs > median).sum()) <= 0.51 * len(secs) + 1


@parametrize_queries("inspection_sample")
def test_inspection_sample_fills_every_stratum(result, duck):
    stratum_cols = ["tile_x", "tile_y", "outcome"]
    links = duck.sql(f"""SELECT link_id, outcome,
               floor((x1 + x2) / 4000)::BIGINT AS tile_x, floor((y1 + y2) / 4000)::BIGINT AS tile_y
        FROM ({links_sql.CLASSIFY_LINKS}) JOIN link_layer USING (link_id)""").df()
    sample = result.to_pandas()
    stratum_sizes = links.groupby(stratum_cols).size()
    assert sample.link_id.is_unique and len(sample.merge(links)) == len(sample)
    assert (
        sample.groupby(stratum_cols).size().to_dict()
        == stratum_sizes.clip(upper=5).to_dict()
    )
    assert (
        sample.groupby(stratum_cols).stratum_size.max().to_dict()
        == stratum_sizes.to_dict()
    )


@parametrize_queries("learn_run_times")
def test_run_time_predictions_outperform_median_baseline(result, duck):
    hops = duck.sql(
        sql.query(
            timetable_sql.HOPS,
            "SELECT trip_id, stop_sequence, secs AS actual_secs FROM hops",
        )
    )
    assert_same_table(result.drop_columns("predicted_secs"), hops.to_arrow_table())
    actual, predicted = (
        result[name].to_numpy() for name in ("actual_secs", "predicted_secs")
    )
    assert abs(predicted - actual).mean() <= abs(np.median(actual) - actual).mean() / 2


@parametrize_queries("learn_route_mode")
def test_every_route_is_labelled_and_scored(result, duck):
    labels_sql = "SELECT route_id, bool_or(route_type = 3) AS is_bus FROM routes WHERE route_id IS NOT NULL GROUP BY ALL"
    assert_same_table(
        result.drop_columns("bus_score"), duck.sql(labels_sql).to_arrow_table()
    )
    assert result["bus_score"].to_pandas().between(0, 1).all()


@parametrize_queries("learn_stop_zones")
def test_stop_zone_inertia_is_comparable_to_quartile_baseline(result, duck):
    quartiles_sql = """SELECT *, ntile(4) OVER (PARTITION BY strip ORDER BY y) AS part
                   FROM (SELECT *, ntile(4) OVER (ORDER BY x) AS strip FROM positions)"""
    stops = (
        duck.sql(sql.query(sql.STOP_POSITIONS, quartiles_sql))
        .df()
        .merge(result.to_pandas(), "outer")
    )
    coords = stops[["x", "y"]].to_numpy()
    baseline_centroids = (
        stops.groupby(["strip", "part"])[["x", "y"]].transform("mean").to_numpy()
    )
    assert set(stops.zone_no) == set(range(16))
    assert ((coords - stops[["centre_x", "centre_y"]].to_numpy()) ** 2).sum() <= 1.2 * (
        (coords - baseline_centroids) ** 2
    ).sum()


@parametrize_queries("learn_snap_tolerance")
def test_snap_tolerance_minimizes_within_class_variance_of_log_gaps(result, duck):
    gaps_sql = f"""SELECT min(distance) AS gap FROM {sql.near("nodes", "links", 10)}
                  WHERE [x, y] NOT IN ([x1, y1], [x2, y2]) GROUP BY node_id HAVING gap >= 0.01 ORDER BY gap"""
    log_gaps = np.log(
        duck.sql(sql.query(sql.LAYER_LINKS, sql.held(), gaps_sql)).df().gap.to_numpy()
    )
    n_close = min(
        range(1, len(log_gaps)),
        key=lambda n: log_gaps[:n].var() * n + log_gaps[n:].var() * (len(log_gaps) - n),
    )
    (row,) = result.to_pylist()
    assert (row["n_gaps"], row["n_close"]) == (len(log_gaps), n_close)


@parametrize_queries("map_match_shapes")
def test_matched_paths_are_connected_and_approximate_on_street_length(result, duck):
    matched = result.to_pandas().sort_values(["shape_id", "path_pos"])
    prev_to_node = matched.groupby(["shape_id", "path_no"]).to_node.shift()
    assert (prev_to_node.isna() | (prev_to_node == matched.from_node)).all()
    on_street_m = duck.sql(shapes_sql.STREET_LAYER_AGREEMENT).df().on_street_m.sum()
    assert matched.length_m.sum() == pytest.approx(on_street_m, rel=0.15)


@parametrize_queries("fit_centre_lines")
def test_centre_lines_cover_shapes_and_are_shorter_than_network(result, duck):
    duck.register("fitted", result)
    coverage, fitted_m, network_m = duck.sql(
        sql.query(
            "shape_rows AS (FROM shapes)",
            sql.FEED_NETWORK,
            sql.chopped("fitted", "centres"),
            f"""SELECT (SELECT count(DISTINCT node_id) FROM {sql.near("nodes", "centres", 6)}) / count(*),
                   (SELECT sum({sql.LENGTH}) FROM centres), (SELECT sum(length_m) FROM segments) FROM nodes""",
        )
    ).fetchall()[0]
    assert coverage > 0.97 and fitted_m < network_m
