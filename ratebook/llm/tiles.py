"""Set similarity join with prefix filtering, computed in tiles of bounded size.

Neighbouring sets are packed into cells, and a tile is a pair of cells. A set is shuffled to the
tile of its own cell and another cell only if it shares a prefix token with that cell. Each tile
intersects the filters of all token orderings and verifies the remaining candidates. It returns a
link count and one edge per set rather than every matching pair.

Both entry points take `sets` (`set_id`, `size`, `copies`, `prefix`) and `shingled` (`set_id`,
`shingles`). They return one row per tile and linked set, with the `root` of the set's component
and its `n_links` within that tile.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.llm.shingles import (
    SimilarityConfig,
    candidates,
    find_component_roots,
    verify_pairs,
)
from ratebook.operators.components import connected_components
from ratebook.operators.joins import skew_aware_join, with_key_aggregates
from ratebook.sources.scratch import materialize

# Approximate cell capacity in shingles and in sets; whichever is reached first applies.
SHINGLES_PER_CELL = 1 << 18
CELL_SETS = 512


def all_links(
    sets: DataFrame, shingled: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Count every link once per endpoint. Takes O(n^2) time for a group of n near-duplicates."""
    cells = _assign_cells_by_neighbour(sets)
    return _compare_in_tiles(
        _find_target_cells(_build_postings(cells), _build_postings(cells)),
        cells,
        shingled,
        rule,
    )


def spanning_links(
    sets: DataFrame, shingled: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Return edges with the same connected components as `all_links`.

    `n_links` is positive but is not an actual count.

    The first pass compares each set with a single cell, which connects a group of near-duplicates
    in linear time. The second pass makes the result exact by comparing all sets that share a
    token, skipping pairs that are already within that token's largest component.
    """
    cells = _assign_cells_by_neighbour(sets)
    first_pass_links = _compare_in_tiles(
        _route_to_hub_cells(_build_postings(cells)), cells, shingled, rule
    )
    provisional_components = _with_components(cells, first_pass_links)

    unresolved = _assign_cross_component_cells(provisional_components)
    outsider_routes = _route_to_tiles(
        _build_postings(unresolved), _build_postings(unresolved.filter("is_outsider"))
    )
    second_pass_links = _compare_in_tiles(outsider_routes, unresolved, shingled, rule)
    component_links = provisional_components.filter(F.col("members") > 1).select(
        "set_id", "component", F.lit(1)
    )
    return second_pass_links.union(component_links)


def _build_postings(sets: DataFrame) -> DataFrame:
    return sets.withColumn("shingle", F.explode("prefix")).drop("prefix")


def _assign_cells_by_neighbour(sets: DataFrame) -> DataFrame:
    """Assign cells to sets that share a prefix token, grouping them by minimum neighbour id."""
    postings = _build_postings(sets.select("set_id", "size", "copies", "prefix"))
    return _pack_into_cells(
        with_key_aggregates(
            postings, "shingle", least=F.min("set_id"), holders=F.count("*")
        )
        .filter(F.col("holders") > 1)
        .groupBy("set_id", "size", "copies")
        .agg(F.min("least").alias("anchor"), F.collect_list("shingle").alias("prefix"))
    )


def _with_components(cells: DataFrame, links: DataFrame) -> DataFrame:
    """Add each set's connected `component` under `links`, and the component size as `members`."""
    components = connected_components(links.select("set_id", "root")).toDF(
        "set_id", "component"
    )
    labelled = cells.join(components, "set_id", "left").select(
        "set_id",
        "size",
        "copies",
        "prefix",
        F.coalesce("component", "set_id").alias("component"),
    )
    return materialize(
        with_key_aggregates(labelled, "component", members=F.count("*")), "provisional"
    )


def _assign_cross_component_cells(provisional_components: DataFrame) -> DataFrame:
    """Assign cells to sets that share a token with a set in another component.

    `is_outsider` is true unless the set is in the largest component for every such token.
    Outsiders get separate cells; otherwise all cells of a large group would be compared pairwise.
    """
    cross_component_postings = with_key_aggregates(
        _build_postings(provisional_components),
        "shingle",
        least=F.min("set_id"),
        largest=F.max_by("component", "members"),
        is_contested=F.min("component") != F.max("component"),
    ).filter("is_contested")
    unresolved = cross_component_postings.groupBy("set_id", "size", "copies").agg(
        F.min("least").alias("anchor"),
        F.bool_or(F.col("component") != F.col("largest")).alias("is_outsider"),
        F.collect_list("shingle").alias("prefix"),
    )
    return _pack_into_cells(
        unresolved.withColumn("anchor", F.xxhash64("anchor", "is_outsider"))
    )


def _pack_into_cells(sets: DataFrame) -> DataFrame:
    """Add a `cell` column by hashing each `anchor`'s sets into as many cells as they need."""
    cell_fraction = F.greatest(F.col("size") / SHINGLES_PER_CELL, F.lit(1 / CELL_SETS))
    with_cell_counts = with_key_aggregates(
        materialize(sets, "anchors"), "anchor", cells=F.ceil(F.sum(cell_fraction))
    )
    cell_id = F.xxhash64("anchor", F.pmod(F.xxhash64("set_id"), F.col("cells")))
    return materialize(
        with_cell_counts.withColumn("cell", cell_id).drop("anchor", "cells"), "cells"
    )


def _find_target_cells(
    source_postings: DataFrame, target_postings: DataFrame
) -> DataFrame:
    """Pair each source set with every cell (`other`) where a target posting shares its token."""
    token_cells = target_postings.select(
        "shingle", F.col("cell").alias("other")
    ).distinct()
    joined = skew_aware_join(
        source_postings.select("set_id", "shingle"), token_cells, ["shingle"], "left"
    )
    return joined.select("set_id", "other")


def _route_to_tiles(left_postings: DataFrame, right_postings: DataFrame) -> DataFrame:
    """Return the routes that co-locate left and right postings of the same token in a tile."""
    return (
        _find_target_cells(left_postings, right_postings)
        .union(_find_target_cells(right_postings, left_postings))
        .dropna()
    )


def _route_to_hub_cells(postings: DataFrame) -> DataFrame:
    """Route each set to its hub: the cell with the most postings of its most frequent token."""

    def argmax(column: str, by: str) -> Column:
        return F.max(F.struct(by, column))[column]

    token_cell_counts = postings.groupBy("shingle", "cell").count()
    hubs = token_cell_counts.groupBy("shingle").agg(
        argmax("cell", "count").alias("hub"), F.sum("count").alias("holders")
    )
    with_hubs = materialize(
        skew_aware_join(postings, hubs, ["shingle"], "left"), "hubs"
    )
    top_postings = with_hubs.groupBy("set_id", "cell").agg(
        argmax("shingle", "holders").alias("shingle")
    )
    return _route_to_tiles(
        top_postings, with_hubs.filter(F.col("cell") == F.col("hub"))
    )


def _compare_in_tiles(
    routes: DataFrame, cells: DataFrame, shingled: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, rule)

    links = (
        routes.distinct()
        .join(cells.select("set_id", "copies", "prefix", "cell"), "set_id")
        .join(shingled.select("set_id", "shingles"), "set_id")
        .withColumns(
            {"low": F.least("cell", "other"), "high": F.greatest("cell", "other")}
        )
        .groupBy("low", "high")
        .applyInArrow(compare, "set_id bigint, root bigint, n_links bigint")
    )
    return materialize(links, "links")


def _compare_tile(tile: pa.Table, rule: SimilarityConfig) -> pa.Table:
    tile = tile.sort_by("set_id")
    set_ids, copies, cell_ids = (
        tile[name].to_numpy() for name in ("set_id", "copies", "cell")
    )
    sets = [row.values.to_numpy() for row in tile["shingles"]]
    prefixes = [row.values.to_numpy() for row in tile["prefix"]]
    pairing_keys = set_ids if tile["low"][0] == tile["high"][0] else cell_ids
    pairs = np.argwhere(pairing_keys[:, None] < pairing_keys)

    links = verify_pairs(candidates(pairs, sets, prefixes, rule), sets, rule)
    n_links = np.zeros(len(set_ids), np.int64)
    np.add.at(n_links, links.ravel(), copies[links[:, ::-1].ravel()])
    roots = set_ids[find_component_roots(links, len(set_ids))]
    return pa.table({"set_id": set_ids, "root": roots, "n_links": n_links}).filter(
        n_links > 0
    )
