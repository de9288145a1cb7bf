"""Group tickers into connected components of the thresholded correlation graph. The search is exact at any scale.

Correlation is the cosine of an angle, and angles obey the triangle inequality. This allows two pruning steps that
never lose an edge. First, series whose angles to the market differ by more than the threshold angle are not compared.
Second, series close to a leader form a ball, and only leaders are compared; members are checked only when two balls
are close but not yet connected. Uncorrelated series with similar beta are still compared pairwise.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tickerloom.operators.components import find_connected_components
from tickerloom.operators.correlation import THRESHOLD, SERIES_PER_TILE, to_unit_vectors
from tickerloom.operators.rows import with_group_aggregates
from tickerloom.sources.scratch import materialize

# Series are binned into bands by their angle to the market. The threshold angle spans this many bands.
_BANDS = 4
# Tolerance for floating-point error in the angles, which are least precise near zero.
_TOLERANCE = 1e-6


def find_correlated_groups(
    series: DataFrame, threshold: float = THRESHOLD, tile_series: int = SERIES_PER_TILE
) -> DataFrame:
    """Label each ticker with its group's minimum ticker and size. Each task holds about ``2 * tile_series`` series."""
    members = materialize(build_ball_cover(series, threshold, tile_series))
    leaders = members.filter(F.col("ticker") == F.col("leader"))
    leader_tiles = build_leader_tiles(leaders, tile_series).groupBy("low", "high")
    leader_pairs = materialize(
        _apply_per_group(
            leader_tiles,
            _compare_leaders,
            threshold,
            "a string, b string, linked boolean",
        )
    )
    member_tiles = _build_member_tiles(
        leader_pairs.filter(~F.col("linked")), members, tile_series
    ).groupBy("a", "part")
    edges = _apply_per_group(
        member_tiles, _compare_members, threshold, "a string, b string"
    )
    roots = find_connected_components(
        edges.union(leader_pairs.filter("linked").drop("linked")).union(
            members.select("ticker", "leader")
        )
    )
    grouped = members.join(roots, F.col("ticker") == F.col("node"), "left")
    grouped = grouped.select(
        "ticker", F.coalesce("root", "ticker").alias("group_ticker")
    )
    return with_group_aggregates(
        grouped, ["group_ticker"], "ticker", group_size=(F.sum, F.lit(1))
    )


def build_ball_cover(
    series: DataFrame, threshold: float, tile_series: int
) -> DataFrame:
    """Assign each series to a ``band`` and a ball, adding the ball's ``leader``, angular ``radius`` and ``size``."""
    series = materialize(series)
    max_angle = math.acos(threshold)
    # Any reference vector gives correct results. Daily market breadth (net advances) separates the series best.
    daily_breadth = (
        series.select(F.posexplode("returns"))
        .groupBy("pos")
        .agg(F.sum(F.signum("col")))
    )
    market = np.array([total + 0.5 for _, total in sorted(daily_breadth.collect())])

    def with_band(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            angles = _angles(
                to_unit_vectors(batch["returns"]) @ market / np.linalg.norm(market)
            )
            yield batch.append_column(
                "band",
                pa.array((angles * _BANDS / (max_angle + _TOLERANCE)).astype(np.int32)),
            )

    schema = "ticker string, returns array<double>, band int"
    blocks = _assign_blocks(
        materialize(series.mapInArrow(with_band, schema)), tile_series
    )[0].groupBy("block")
    return _apply_per_group(
        blocks,
        _assign_leaders,
        max_angle / 2,
        f"{schema}, leader string, radius double, size long",
    )


def build_leader_tiles(leaders: DataFrame, tile_series: int) -> DataFrame:
    """Replicate each leader for every block within ``_BANDS`` of its band, keyed by the block pair ``low``, ``high``."""
    blocked, blocks = _assign_blocks(leaders, tile_series)
    nearby_blocks = {
        band: [
            block_range
            for other_band, block_range in blocks.items()
            if abs(other_band - band) <= _BANDS
        ]
        for band in blocks
    }
    first_block = _lookup_by_band(
        {band: ranges[0].start for band, ranges in nearby_blocks.items()}
    )
    last_block = _lookup_by_band(
        {band: ranges[-1].stop - 1 for band, ranges in nearby_blocks.items()}
    )
    replicated = blocked.withColumn(
        "partner", F.explode(F.sequence(first_block, last_block))
    )
    return replicated.withColumns(
        {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
    )


def _assign_blocks(
    df: DataFrame, tile_series: int
) -> tuple[DataFrame, dict[int, range]]:
    """Hash each band's rows into a range of block IDs. There are only a few dozen bands, so collecting counts is safe."""
    block_counts = {
        band: math.ceil(size / tile_series)
        for band, size in sorted(df.groupBy("band").count().collect())
    }
    offsets = dict(zip(block_counts, accumulate(block_counts.values(), initial=0)))
    block = _lookup_by_band(offsets) + F.pmod(
        F.hash("ticker"), _lookup_by_band(block_counts)
    )
    return df.withColumn("block", block), {
        band: range(offset, offset + block_counts[band])
        for band, offset in offsets.items()
    }


def _lookup_by_band(values: Mapping[int, int]) -> Column:
    entries = [F.lit(number) for pair in values.items() for number in pair]
    return F.create_map(entries).cast("map<int, int>")[F.col("band")]


def _apply_per_group(
    groups: GroupedData,
    func: Callable[[float, pa.Table], pa.Table],
    threshold: float,
    schema: str,
) -> DataFrame:
    def apply_to_group(group: pa.Table) -> pa.Table:
        return func(threshold, group)

    return groups.applyInArrow(apply_to_group, schema)


def _assign_leaders(radius: float, block: pa.Table) -> pa.Table:
    """Run greedy leader clustering: each unassigned series becomes the leader of all unassigned series within ``radius``."""
    block = block.drop_columns("block").sort_by("ticker")
    vectors = to_unit_vectors(block["returns"])
    leaders = np.full(len(vectors), -1)
    radii = np.zeros(len(vectors))
    for index, cosines in enumerate(vectors @ vectors.T):
        if leaders[index] < 0:
            is_member = (leaders < 0) & (cosines >= math.cos(radius))
            is_member[index] = True
            leaders[is_member], radii[is_member] = index, _angles(
                cosines[is_member].min()
            )
    new_columns = {
        "leader": block["ticker"].take(leaders),
        "radius": radii,
        "size": np.bincount(leaders)[leaders],
    }
    return pa.table(dict(zip(block.column_names, block.columns)) | new_columns)


def _compare_leaders(threshold: float, tile: pa.Table) -> pa.Table:
    """Return edges that connect a tile's correlated leaders, plus unconnected pairs whose balls may share an edge.

    In each unconnected pair, ``a`` is the leader of the larger ball.
    """
    tile = tile.sort_by("ticker")
    vectors = to_unit_vectors(tile["returns"])
    radii = tile["radius"].to_numpy()
    sizes = tile["size"].to_numpy()
    left, right = (
        np.flatnonzero(tile["block"].to_numpy() == tile[column][0].as_py())
        for column in ("low", "high")
    )
    cosines = vectors[left] @ vectors[right].T
    max_angle = math.acos(threshold) + _TOLERANCE
    src, dst = np.nonzero(
        cosines
        >= np.cos(np.minimum(max_angle + radii[left] + radii.max(), math.pi))[:, None]
    )
    cosines = cosines[src, dst]
    src = left[src]
    dst = right[dst]
    roots = _find_local_roots(
        len(vectors), src[cosines >= threshold], dst[cosines >= threshold]
    )
    non_roots = np.flatnonzero(roots != np.arange(len(vectors)))

    is_candidate = (roots[src] != roots[dst]) & (
        _angles(cosines) <= max_angle + radii[src] + radii[dst]
    )
    is_candidate &= (src < dst) | (left[0] != right[0])
    src, dst = src[is_candidate], dst[is_candidate]
    larger, smaller = np.where(sizes[src] >= sizes[dst], [src, dst], [dst, src])
    a, b = (
        tile["ticker"].take(np.concatenate(endpoints))
        for endpoints in ((non_roots, larger), (roots[non_roots], smaller))
    )
    return pa.table({"a": a, "b": b, "linked": np.arange(len(a)) < len(non_roots)})


def _build_member_tiles(
    pairs: DataFrame, members: DataFrame, tile_series: int
) -> DataFrame:
    """For each ball ``a``, hash the members of its neighbouring balls into parts and replicate its own members to each."""
    points = members.select("leader", "ticker", "returns")
    neighbours = pairs.select("a", F.col("b").alias("leader")).join(points, "leader")
    part_counts = neighbours.groupBy("a").agg(
        F.ceil(F.count("*") / tile_series).alias("parts")
    )
    salted_neighbours = neighbours.join(part_counts, "a").withColumn(
        "part", F.pmod(F.hash("ticker"), F.col("parts"))
    )
    ball_members = points.withColumn("a", F.col("leader")).join(part_counts, "a")
    return salted_neighbours.unionByName(
        ball_members.withColumn(
            "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
        )
    )


def _compare_members(threshold: float, tile: pa.Table) -> pa.Table:
    vectors = to_unit_vectors(tile["returns"])
    in_ball_a = tile["leader"].to_numpy() == tile["a"].to_numpy()
    is_correlated = (vectors[~in_ball_a] @ vectors[in_ball_a].T >= threshold).any(
        axis=1
    )
    return (
        tile.filter(~in_ball_a)
        .filter(is_correlated)
        .select(["a", "leader"])
        .rename_columns(["a", "b"])
    )


def _angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


def _find_local_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the minimum row index in each row's connected component, using vectorized union-find."""
    roots = np.arange(num_nodes)
    while (needs_merge := roots[src] != roots[dst]).any():
        src = roots[src[needs_merge]]
        dst = roots[dst[needs_merge]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
