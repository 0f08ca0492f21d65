"""Apply shape updates incrementally to stored shapes and a stored network."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from streetloom.functions.geometry import ENDS, midpoint
from streetloom.operators.duplicates import drop_copies, drop_near_duplicates
from streetloom.operators.lines import line_links
from streetloom.operators.nodes import collapse_identical, nodes_on_links
from streetloom.operators.shapes import route_lines
from streetloom.operators.spatial import (
    CELL,
    cells_near_boxes,
    cells_near_segments,
    point_cell,
)
from streetloom.operators.splitting import (
    drop_repeated_segments,
    split_at_nearest,
    split_in_order,
)
from streetloom.operators.updates import (
    apply_updates,
    updates_to_shapes,
    get_latest_updates,
)
from streetloom.runtime import (
    materialize,
    materialize_and_count,
    run_concurrently,
    scratch_scope,
)
from streetloom.settings import FEED_SETTINGS, Settings
from streetloom.sources.store import TableStore

_AREA_CELL_SIZE = 32.0
_TILE_SIZE = 8192.0
_TILE = ("tile_x", "tile_y")
_TILED_LINK = (*_TILE, "link_id")


class ShapeTable:
    """A stored ``shapes`` table with merge-on-read updates.

    A merge rewrites only the latest updates, which are applied to the base table at read time, so its cost
    does not depend on the size of the feed. Each shape's latest version is retained indefinitely, even if it is a
    deletion, so that a late-arriving older update cannot overwrite it.
    """

    def __init__(self, store: TableStore, name: str = "shapes") -> None:
        self._store = store
        self._base = name
        self._winners = f"{name}_updates"

    def create(self, shapes: DataFrame) -> None:
        """Overwrite the base table with ``shapes`` and clear any stored updates."""
        if self._store.info(self._winners):
            self._store.write(self._winners, self._store.read(self._winners).limit(0))
        self._store.write(self._base, shapes)

    def merge(self, updates: DataFrame) -> None:
        """Merge a batch of updates idempotently. Batches may arrive out of order."""
        updates = updates.withColumn("is_pending", lit(True))
        if self._store.info(self._winners):
            updates = updates.unionByName(self._store.read(self._winners))
        self._store.write(self._winners, get_latest_updates(updates))

    def compact(self) -> None:
        """Compact pending updates into the base table to speed up later reads and merges."""
        if self._store.info(self._winners):
            self._store.write(self._base, self.read())
            compacted_cols = {
                "is_pending": lit(False),
                "shape_points": F.slice("shape_points", 1, 0),
            }
            self._store.write(
                self._winners,
                self._store.read(self._winners).withColumns(compacted_cols),
            )

    def read(self) -> DataFrame:
        shapes = self._store.read(self._base)
        if not self._store.info(self._winners):
            return shapes
        return apply_updates(
            shapes, self._store.read(self._winners).filter("is_pending")
        )


class RefreshableNetwork:
    """A stored network that is refreshed incrementally around changed shapes, with the same result as a full rebuild.

    Dense link IDs would all shift when one shape changes, so links use the composite key ``(shape_id, pos)``
    and nodes use ``(is_end, link)``. Both sort in the same order as the dense IDs, so tie-breaking between
    links or nodes gives the same result.

    Links and segments are bucketed by map tile, and lines by shape. A refresh reads and rewrites only the
    buckets of the affected tiles and shapes, and all tables are committed in one transaction.
    """

    def __init__(self, store: TableStore, settings: Settings = FEED_SETTINGS) -> None:
        if settings.merge or settings.collapse != "exact":
            raise ValueError(
                "merged lines and clustered nodes can change at any distance, so they need a full build"
            )
        self._store, self._settings = store, settings

    def create(self, shapes: DataFrame) -> None:
        """Build the network of ``shapes`` from scratch."""
        with self._store.transaction(), scratch_scope():
            if self._store.info("applied_updates"):
                self._store.write(
                    "applied_updates", self._store.read("applied_updates").limit(0)
                )
            lines = self._save(
                "route_lines",
                route_lines(shapes, self._settings.projection),
                ["line_id"],
            )
            links = materialize(
                self._survivors(
                    self._save(
                        "raw_links", _with_midpoint_tile(_build_links(lines))
                    ).drop(*_TILE)
                )
            )
            self._save("surviving_links", self._in_passed_tiles(links))
            raw_segments = self._save(
                "link_pieces",
                _with_midpoint_tile(self._pieces(links, _build_endpoints(links))),
            )
            self._save("network", _final_segments(raw_segments))

    def refresh(self, updates: DataFrame) -> None:
        """Apply the updates that are newer than the versions already applied."""
        versions = updates.select("shape_id", "published_at", "update_id")
        applied = versions.limit(0)
        if self._store.info("applied_updates"):
            applied = self._store.read_keys(
                "applied_updates", updates.select("shape_id")
            )
        new_versions = get_latest_updates(versions.unionByName(applied)).join(
            applied, "update_id", "left_anti"
        )
        with self._store.transaction(), scratch_scope():
            pending, n_pending = materialize_and_count(
                get_latest_updates(updates).join(new_versions, "update_id", "left_semi")
            )
            if n_pending:
                self._refresh_segments(
                    self._refresh_links(self._refresh_lines(pending))
                )
                self._store.merge(
                    "applied_updates", pending.select(*versions.columns), ["shape_id"]
                )

    def read(self) -> DataFrame:
        """Return the segments as ``(shape_id, pos, pair_idx, x1, y1, x2, y2)``."""
        return self._store.read("network").drop(*_TILE)

    def _refresh_lines(self, updates: DataFrame) -> DataFrame:
        """Replace the lines and raw links of the updated shapes, and return both their old and new links."""
        line_ids = updates.selectExpr("shape_id AS line_id")
        old_lines = materialize(self._store.read_keys("route_lines", line_ids))
        new_lines = materialize(
            route_lines(updates_to_shapes(updates), self._settings.projection)
        )
        old_links, new_links = (
            materialize(_with_midpoint_tile(_build_links(lines)))
            for lines in (old_lines, new_lines)
        )
        merge_jobs = [
            partial(
                self._merge,
                "route_lines",
                new_lines,
                ["line_id"],
                line_ids,
                ["line_id"],
            ),
            partial(
                self._merge,
                "raw_links",
                new_links,
                _TILED_LINK,
                old_links.unionByName(new_links),
            ),
        ]
        run_concurrently(self._store.spark, merge_jobs)
        return old_links.unionByName(new_links).drop(*_TILE)

    def _refresh_links(self, updated_links: DataFrame) -> DataFrame:
        """Rerun deduplication near the midpoints of ``updated_links``, and return the links added or removed."""
        search_radius = 2 * self._settings.duplicate_radius

        def with_nearby_cells(
            links: DataFrame,
            distance: float = search_radius,
            cell_size: float = _AREA_CELL_SIZE,
        ) -> DataFrame:
            return cells_near_boxes(
                links.withColumns(midpoint()), ("x", "y") * 2, distance, cell_size
            )

        def filter_to_area(links: DataFrame) -> DataFrame:
            return _join_on_cells(links.withColumns(midpoint()), area_cells).select(
                "link_id", *ENDS
            )

        area_cells = materialize(
            with_nearby_cells(updated_links).select(*CELL).distinct()
        )
        tiles = _cells_to_tiles(
            with_nearby_cells(
                updated_links, 2 * search_radius + _AREA_CELL_SIZE, _TILE_SIZE
            )
        )
        candidates = with_nearby_cells(self._store.read_keys("raw_links", tiles)).join(
            area_cells, list(CELL), "left_semi"
        )
        old_links = filter_to_area(
            self._store.read_keys("surviving_links", tiles)
        ).withColumn("is_new", lit(False))
        new_links = filter_to_area(
            self._survivors(candidates.select("link_id", *ENDS))
        ).withColumn("is_new", lit(True))
        change_flags = F.min("is_new").alias("came"), F.max("is_new").alias("stays")
        changes = materialize(
            old_links.unionByName(new_links)
            .groupBy("link_id", *ENDS)
            .agg(*change_flags)
            .filter("came = stays")
        )
        tiled_changes = self._in_passed_tiles(changes)
        self._merge(
            "surviving_links",
            tiled_changes.filter("came").drop("came", "stays"),
            _TILED_LINK,
            tiled_changes,
        )
        return changes.drop("came", "stays")

    def _refresh_segments(self, changed_links: DataFrame) -> None:
        """Re-split links near the endpoints of ``changed_links``, the only places where nodes can have changed."""

        def with_nearby_cells(
            links: DataFrame, cell_size: float = _AREA_CELL_SIZE
        ) -> DataFrame:
            return cells_near_segments(links, self._settings.snap, cell_size)

        def read_links(tiles: DataFrame) -> DataFrame:
            return (
                self._store.read_keys("surviving_links", _cells_to_tiles(tiles))
                .drop(*_TILE)
                .distinct()
            )

        changed_cells = (
            _build_endpoints(changed_links)
            .withColumns(point_cell(_AREA_CELL_SIZE))
            .select(*CELL)
            .distinct()
        )
        candidates = with_nearby_cells(
            read_links(
                _build_endpoints(changed_links).withColumns(point_cell(_TILE_SIZE))
            )
        )
        affected = materialize(
            candidates.join(changed_cells, list(CELL), "left_semi")
            .drop(*CELL)
            .distinct()
        )
        nearby_cells = materialize(with_nearby_cells(affected).select(*CELL).distinct())
        raw_segments = self._pieces(
            affected,
            _join_on_cells(
                _build_endpoints(read_links(with_nearby_cells(affected, _TILE_SIZE))),
                nearby_cells,
            ),
        )

        # A segment's midpoint, like its endpoints, is within snap distance of its link, and segments with the same
        # endpoints share a tile.
        stale_links = materialize(
            self._in_passed_tiles(affected.unionByName(changed_links))
        )
        self._merge(
            "link_pieces", _with_midpoint_tile(raw_segments), _TILED_LINK, stale_links
        )
        tiles = stale_links.select(*_TILE).distinct()
        self._merge(
            "network",
            _final_segments(self._store.read_keys("link_pieces", tiles)),
            _TILE,
            tiles,
        )

    def _in_passed_tiles(self, links: DataFrame) -> DataFrame:
        return cells_near_segments(
            links, self._settings.snap, _TILE_SIZE
        ).withColumnsRenamed(dict(zip(CELL, _TILE)))

    def _survivors(self, links: DataFrame) -> DataFrame:
        return drop_near_duplicates(
            materialize(drop_copies(links)), self._settings.duplicate_radius
        )

    def _pieces(self, links: DataFrame, endpoints: DataFrame) -> DataFrame:
        node_links = materialize(
            nodes_on_links(
                materialize(collapse_identical(endpoints)), links, self._settings.snap
            )
        )
        return (
            split_in_order(node_links)
            if self._settings.split == "chain"
            else split_at_nearest(node_links, self._settings.tie)
        )

    def _save(
        self, name: str, df: DataFrame, bucket_by: Sequence[str] = _TILE
    ) -> DataFrame:
        return self._store.write(
            name, df, bucket_by=bucket_by, srid=self._settings.projection.target_srid
        )

    def _merge(
        self,
        name: str,
        df: DataFrame,
        on: Sequence[str],
        replaced: DataFrame,
        bucket_by: Sequence[str] = _TILE,
    ) -> None:
        self._store.merge(
            name,
            df,
            on,
            replaced,
            bucket_by,
            srid=self._settings.projection.target_srid,
        )


def _with_midpoint_tile(links: DataFrame) -> DataFrame:
    return (
        links.withColumns(midpoint())
        .withColumns(point_cell(_TILE_SIZE, _TILE))
        .drop("x", "y")
    )


def _cells_to_tiles(df: DataFrame) -> DataFrame:
    return materialize(df.select(*CELL).distinct().toDF(*_TILE))


def _build_links(lines: DataFrame) -> DataFrame:
    return line_links(lines).selectExpr(
        "struct(line_id AS shape_id, pos) AS link_id", *ENDS
    )


def _build_endpoints(links: DataFrame) -> DataFrame:
    endpoints = links.selectExpr(
        "link_id", "stack(2, false, x1, y1, true, x2, y2) AS (is_end, x, y)"
    )
    return endpoints.selectExpr("struct(is_end, link_id) AS endpoint_id", "x", "y")


def _join_on_cells(
    points: DataFrame, cells: DataFrame, how: str = "left_semi"
) -> DataFrame:
    return (
        points.withColumns(point_cell(_AREA_CELL_SIZE))
        .join(cells, list(CELL), how)
        .drop(*CELL)
    )


def _final_segments(raw_segments: DataFrame) -> DataFrame:
    return drop_repeated_segments(raw_segments).select(
        "link_id.shape_id", "link_id.pos", "pair_idx", *ENDS, *_TILE
    )
