"""Discover a user's significant places by clustering raw GPS coordinates."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import product

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from senseweave.functions.columns import first_non_null
from senseweave.functions.geo import has_valid_coordinates
from senseweave.primitives.components import connected_components
from senseweave.session import register_package_by_value
from senseweave.sources.storage import checkpoint

CELLS_PER_DEGREE = 5000
MIN_FIXES_PER_CELL = 3
TILE_CELLS = 128

_CELL_KEY = ["user_id", "north", "east"]


def discover(
    fixes: DataFrame,
    cells_per_degree: int = CELLS_PER_DEGREE,
    min_fixes: int = MIN_FIXES_PER_CELL,
    tile_cells: int = TILE_CELLS,
) -> DataFrame:
    """Return one row per place, defined as a connected component of a user's dense grid cells.

    Components are first labelled locally within square tiles of bounded size. Only the few that
    cross a tile boundary need to be merged by the distributed connected components step.
    """
    fix_stats = checkpoint(_aggregate_fixes_by_cell(fixes, cells_per_degree))
    cells = fix_stats.groupBy(*_CELL_KEY).agg(
        F.min("first_fix_id").alias("cell_id"), F.sum("fixes").alias("fixes")
    )
    places = _assign_place_ids(cells.where(F.col("fixes") >= min_fixes), tile_cells)

    sums = [F.sum(name).alias(name) for name in ("fixes", "latitudes", "longitudes")]
    label_stats = (
        fix_stats.join(places, _CELL_KEY)
        .groupBy("place_id", "user_id", "label")
        .agg(F.expr("count_if(first_fix_id = cell_id) AS cells"), *sums)
    )
    return label_stats.groupBy("place_id", "user_id").agg(
        F.sum("cells").alias("cells"),
        F.sum("fixes").alias("fixes"),
        F.expr("sum(latitudes) / sum(fixes) AS latitude"),
        F.expr("sum(longitudes) / sum(fixes) AS longitude"),
        first_non_null("label", F.expr("(-fixes, label)")).alias("place_label"),
    )


def _aggregate_fixes_by_cell(fixes: DataFrame, cells_per_degree: int) -> DataFrame:
    """Deduplicate valid GPS fixes and aggregate them by user, grid cell and label."""
    valid_fixes = (
        fixes.where(has_valid_coordinates()).drop("captured_at", "zone_type").distinct()
    )
    return valid_fixes.groupBy(
        "user_id",
        F.floor(F.col("latitude") * cells_per_degree).alias("north"),
        F.floor(F.col("longitude") * cells_per_degree).alias("east"),
        F.expr("nullif(lower(place_label), '')").alias("label"),
    ).agg(
        F.min("fix_id").alias("first_fix_id"),
        F.count("*").alias("fixes"),
        F.sum("latitude").alias("latitudes"),
        F.sum("longitude").alias("longitudes"),
    )


def _assign_place_ids(cells: DataFrame, tile_cells: int) -> DataFrame:
    """Add ``place_id``, the minimum ``cell_id`` in each cell's connected component."""
    register_package_by_value()

    @F.pandas_udf("ARRAY<BIGINT>")
    def label_tiles(norths: pd.Series, easts: pd.Series, ids: pd.Series) -> pd.Series:
        return pd.Series(
            [_label_tile_components(*tile) for tile in zip(norths, easts, ids)]
        )

    def explode_tile_indices(axis: str) -> Column:
        # Each tile overlaps the previous one by one cell, so adjacent cells always share a tile.
        first_tile, last_tile = (
            F.floor((F.col(axis) + offset) / tile_cells) for offset in (0, 1)
        )
        return F.explode(F.sequence(first_tile, last_tile))

    tiles = (
        cells.withColumn("tile_north", explode_tile_indices("north"))
        .withColumn("tile_east", explode_tile_indices("east"))
        .groupBy("user_id", "tile_north", "tile_east")
        .agg(F.expr("collect_list((north, east, cell_id)) AS cell"))
        .withColumn("piece", label_tiles("cell.north", "cell.east", "cell.cell_id"))
    )
    labelled_cells = checkpoint(
        tiles.select("user_id", F.inline(F.arrays_zip("cell", "piece")))
        .groupBy("user_id", "cell.north", "cell.east", "cell.cell_id")
        .agg(F.min("piece").alias("node"), F.collect_set("piece").alias("pieces"))
    )
    roots = connected_components(labelled_cells.select("node", F.explode("pieces")))
    return labelled_cells.join(roots, "node", "left").select(
        *_CELL_KEY, "cell_id", F.coalesce("root", "node").alias("place_id")
    )


def _label_tile_components(
    norths: Iterable[int], easts: Iterable[int], ids: Iterable[int]
) -> list[int]:
    """Flood-fill one tile, labelling each cell with the minimum id in its connected component."""
    cells = [(int(north), int(east)) for north, east in zip(norths, easts)]
    unvisited = set(cells)
    component_ids = {}
    for cell_id, start in sorted(zip(ids, cells)):
        frontier = unvisited & {start}
        while frontier:
            unvisited -= frontier
            component_ids.update(dict.fromkeys(frontier, cell_id))
            frontier = unvisited.intersection(
                neighbour
                for north, east in frontier
                for neighbour in product(
                    range(north - 1, north + 2), range(east - 1, east + 2)
                )
            )
    return [component_ids[cell] for cell in cells]
