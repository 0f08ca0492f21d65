"""Register a city's tables in the Spark catalog, so that other sessions can query them in plain SQL."""

from __future__ import annotations

import re
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from streetloom.functions.projection import WGS84, Projection
from streetloom.operators.lines import concat_line_parts
from streetloom.plans.feed import ARRIVALS_VIEW, DEGREE_COLUMNS, Feed, store_feed
from streetloom.plans.network import NetworkBuild
from streetloom.runtime import run_concurrently
from streetloom.settings import FEED_SETTINGS, Settings
from streetloom.sources.store import TableStore

_IDENTIFIER = re.compile(r"\w+", re.ASCII)
_PUBLISHED = "streetloom.published"


def publish_city(
    store: TableStore,
    feed: Feed,
    city: str,
    output: str,
    srid: int,
    settings: Settings = FEED_SETTINGS,
) -> None:
    """Publish a feed's tables, ``route_lines``, the network ``output`` and the arrivals view as the database ``city``.

    All data is first written to the city's own folder, so a failed build does not affect readers. The tables are
    external, and those with geometry have the table property ``srid``. Previously published objects are replaced;
    other objects in the database are left unchanged.
    """
    names = [*feed, "route_lines", output]
    if not all(map(_IDENTIFIER.fullmatch, [city, *names])) or len(
        {*names, ARRIVALS_VIEW}
    ) <= len(names):
        raise ValueError(
            "a city and its tables need distinct names of letters, digits and underscores"
        )
    spark = store.spark
    store = TableStore(store.spark, (store.root / city).uri)
    _store_city(
        store,
        feed,
        output,
        replace(
            settings, projection=Projection(WGS84, srid, settings.projection.margin)
        ),
    )

    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{city}` LOCATION {_quote_sql_string((store.root / '_database').uri)}"
    )
    existing = {
        table.name: table
        for table in spark.catalog.listTables(city)
        if not table.isTemporary
    }
    if any(existing[name].tableType == "MANAGED" for name in names if name in existing):
        raise ValueError(f"replacing a managed table in {city} would delete its files")
    for name, table in existing.items():
        if name in names or _PUBLISHED in _get_table_properties(spark, city, name):
            spark.sql(
                f"DROP {'VIEW' if table.tableType == 'VIEW' else 'TABLE'} `{city}`.`{name}`"
            )

    published_flag = f"'{_PUBLISHED}' = true"
    for name in names:
        (folder,) = store.folders(name)
        properties = (
            f"{published_flag}, srid = {srid:d}"
            if name in DEGREE_COLUMNS or name not in feed
            else published_flag
        )
        definition = f"({store.read(name).schema.toDDL()}) USING parquet LOCATION {_quote_sql_string(folder)}"
        spark.sql(
            f"CREATE TABLE `{city}`.`{name}` {definition} TBLPROPERTIES ({properties})"
        )
    spark.sql(
        f"""CREATE OR REPLACE VIEW `{city}`.{ARRIVALS_VIEW} TBLPROPERTIES ({published_flag}) AS
            SELECT trip_id, route_id, service_id, bigint(arrival_time) AS arrival_secs
            FROM `{city}`.trips JOIN `{city}`.stop_times USING (trip_id)"""
    )


def describe_database(spark: SparkSession, city: str) -> DataFrame:
    """Return ``(object_name, kind, n_rows, srid)`` for every table and view in the database."""
    summaries = (
        spark.table(f"`{city}`.`{table.name}`").agg(
            lit(table.name).alias("object_name"),
            lit("view" if table.tableType == "VIEW" else "table").alias("kind"),
            count("*").alias("n_rows"),
            lit(_get_table_properties(spark, city, table.name).get("srid"))
            .cast("int")
            .alias("srid"),
        )
        for table in spark.catalog.listTables(city)
        if not table.isTemporary
    )
    return reduce(DataFrame.unionByName, summaries)


def _store_city(store: TableStore, feed: Feed, output: str, settings: Settings) -> None:
    projection = settings.projection
    projected_feed = {
        **feed,
        **{
            name: projection.apply(feed[name], *lat_lon)
            for name, lat_lon in DEGREE_COLUMNS.items()
        },
    }

    def build_network() -> None:
        build = NetworkBuild(store, settings)
        lines = build.route_lines(feed["shapes"], "route_line_parts")
        store.write(
            "route_lines",
            concat_line_parts(lines).toDF("shape_id", "geom"),
            srid=projection.target_srid,
        )
        build.from_lines(lines, output)

    with store.transaction():
        run_concurrently(
            store.spark, [build_network, partial(store_feed, store, projected_feed)]
        )


def _get_table_properties(spark: SparkSession, city: str, name: str) -> dict[str, str]:
    return dict(spark.sql(f"SHOW TBLPROPERTIES `{city}`.`{name}`").collect())


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
