"""Input tables and the output store shared by the built-in queries."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from streetloom.operators import shapes
from streetloom.operators.nodes import collapse_identical, link_endpoints
from streetloom.plans.network import Network, NetworkBuild
from streetloom.runtime import materialize, run_concurrently
from streetloom.settings import FEED_SETTINGS, LAYER_SETTINGS, Settings
from streetloom.sources.feed_files import FeedFolders, unpack_files
from streetloom.sources.schemas import DEFAULT_SCHEMAS, SKIPPED_TABLES, Schemas
from streetloom.sources.store import TableStore
from streetloom.sources.tables import as_links, read_lines, read_table

PROJECTION = FEED_SETTINGS.projection
SRID = PROJECTION.target_srid
OUTPUT = "network"
ROUTE_LAYER = "route_multi_lines"
WORLD_FILES = "world_feed_files"
FEED_TABLES = (
    "shapes",
    "stops",
    "trips",
    "stop_times",
    "routes",
    "calendar_dates",
    "frequencies",
)

# The date (a weekday, as yyyyMMdd) used by single-day reports.
REPORT_DATE = 20240214
TILE_METRES = 1000.0


class Dataset:
    """A directory of ``<table>.parquet`` inputs. Stages and side outputs go to ``out_dir`` or a new shared directory."""

    def __init__(
        self, spark: SparkSession, data_dir: str, out_dir: str | None = None
    ) -> None:
        self._spark = spark
        self._data_dir = data_dir
        self._out_dir = out_dir

    @cached_property
    def store(self) -> TableStore:
        return TableStore(self._spark, self._out_dir)

    def table(self, name: str) -> DataFrame:
        return read_table(self._spark, self._data_dir, name)

    def view(self, name: str) -> str:
        """Register a table as a temporary view and return the view name."""
        view_name = f"streetloom_{name}"
        self.table(name).createOrReplaceTempView(view_name)
        return view_name

    def feed(self, *tables: str) -> dict[str, DataFrame]:
        """Read the given tables of the regional feed, or all of them by default."""
        names = tables or FEED_TABLES
        return dict(
            zip(
                names,
                run_concurrently(
                    self._spark, [partial(self.table, name) for name in names]
                ),
            )
        )

    def feed_folders(
        self,
        schemas: Schemas = DEFAULT_SCHEMAS,
        only: Sequence[str] = (),
        archive: str = "feed_files",
    ) -> FeedFolders:
        """Unpack the files in the ``archive`` table into feed folders. ``only`` restricts which tables are read."""
        skipped_tables = (
            [table for table in schemas if table not in only]
            if only
            else SKIPPED_TABLES
        )
        return FeedFolders(
            self._spark, unpack_files(self.table(archive)), schemas, skipped_tables
        )

    @cached_property
    def lines(self) -> DataFrame:
        return read_lines(self._spark, self.view("line_layer"))

    @cached_property
    def links(self) -> DataFrame:
        return as_links(self.table("link_layer"))

    def build(self, settings: Settings = LAYER_SETTINGS) -> NetworkBuild:
        return NetworkBuild(self.store, settings)

    def layer_nodes(self, dense_ids: bool = True) -> DataFrame:
        return materialize(
            collapse_identical(link_endpoints(self.links, dense=dense_ids))
        )

    def layer_network(self, dense_ids: bool = True) -> Network:
        """Return the repaired ``link_layer``. Queries that do not output node IDs can disable ``dense_ids``."""
        return self.build().repair(self.links, dense_ids)

    def feed_network(self) -> Network:
        """Build the network from ``shapes``, storing its lines as ``route_lines``."""
        build = self.build(FEED_SETTINGS)
        return build.network_of(build.route_lines(self.table("shapes")))

    def route_lines(self) -> DataFrame:
        return self.build(FEED_SETTINGS).route_lines(self.table("shapes"))

    def shape_links(self) -> DataFrame:
        return shapes.shape_links(self.table("shapes"), PROJECTION)

    def stop_positions(self) -> DataFrame:
        return materialize(shapes.stop_positions(self.table("stops"), PROJECTION))
