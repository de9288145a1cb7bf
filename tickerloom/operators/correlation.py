"""Find tickers with highly correlated daily returns using locality-sensitive hashing (LSH).

The correlation of two series is their cosine similarity after centring. Each series is reduced to a SimHash sketch
using 512 random hyperplanes (Charikar, 2002), then hashed into buckets by random subsets of those bits. Only the
sketches are shuffled to the buckets. Pairs that share a bucket and have a small Hamming distance become candidates,
and the exact correlation is computed only for those. The recall guarantee holds for any number of tickers.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.numbers import percent_change
from tickerloom.operators.bars import ticker_window, get_valid_rows
from tickerloom.operators.rows import get_max_row_per_key, with_group_aggregates
from tickerloom.sources.scratch import materialize

THRESHOLD = 0.9
# Large groups of series are split into parts of about this size.
SERIES_PER_TILE = 2048

_SKETCH_BITS = 512
_SKETCH_COLUMNS = [f"sketch_{word}" for word in range(_SKETCH_BITS // 64)]


@dataclass(frozen=True)
class Search:
    """LSH parameters: ``tables`` hash tables keyed by ``planes`` bits each, and a Hamming limit of ``max_distance``."""

    planes: int
    tables: int
    max_distance: int

    @classmethod
    def sized_for(
        cls, num_series: int, threshold: float, miss_probability: float
    ) -> "Search":
        """Choose at least 16 buckets per series, and the smallest table count and distance that meet the recall guarantee."""
        planes = math.ceil(math.log2(max(num_series, 1))) + 4
        bit_mismatch_prob = math.acos(threshold) / math.pi
        distances = range(_SKETCH_BITS + 1)
        distance_probs = [
            math.comb(_SKETCH_BITS, d)
            * bit_mismatch_prob**d
            * (1 - bit_mismatch_prob) ** (_SKETCH_BITS - d)
            for d in distances
        ]
        table_miss_probs = np.array(
            [
                1
                - math.comb(_SKETCH_BITS - d, planes) / math.comb(_SKETCH_BITS, planes)
                for d in distances
            ]
        )
        tables = next(
            tables
            for tables in count(1)
            if table_miss_probs**tables @ distance_probs <= miss_probability / 2
        )
        return cls(
            planes,
            tables,
            next(
                d
                for d in distances
                if sum(distance_probs[d + 1 :]) <= miss_probability / 2
            ),
        )


def build_return_series(
    raw_df: DataFrame, last_day: date, days: int = 90, min_returns: int = 60
) -> DataFrame:
    """Build a ``returns`` array per ticker for the ``days`` days ending on ``last_day``, filling gaps with 0.

    Tickers with fewer than ``min_returns`` returns or a constant series are excluded.
    """
    first_day = last_day - timedelta(days=days - 1)
    # All earlier history maps to slot -1, so only its latest bar, the only one needed, is shuffled.
    slot = F.greatest(F.datediff("date", F.lit(first_day)), F.lit(-1)).alias("slot")
    rows = (
        get_valid_rows(raw_df)
        .filter(F.col("date") <= last_day)
        .select("ticker", slot, "date", "volume", "close")
    )
    bars = get_max_row_per_key(rows, ["ticker", "slot"], ["date", "volume", "close"])
    daily_returns = bars.withColumn(
        "change", percent_change(F.col("close"), F.lag("close").over(ticker_window()))
    )
    # The collected list is bounded: each ticker has at most ``days`` entries.
    returns_by_ticker = (
        daily_returns.filter(F.col("change").isNotNull())
        .groupBy("ticker")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("slot", "change"))).alias(
                "known"
            )
        )
        .filter(F.size("known") >= min_returns)
    )
    filled = F.transform(
        F.sequence(F.lit(0), F.lit(days - 1)),
        lambda day: F.zeroifnull(F.col("known")[day]),
    )
    values = F.map_values("known")
    fill_value = F.when(F.size("known") < days, 0.0)
    has_variance = F.least(F.array_min(values), fill_value) < F.greatest(
        F.array_max(values), fill_value
    )
    return returns_by_ticker.filter(has_variance).select(
        "ticker", filled.alias("returns")
    )


def find_correlated_pairs(
    series: DataFrame,
    threshold: float = THRESHOLD,
    miss_probability: float = 1e-4,
    tile_series: int = SERIES_PER_TILE,
) -> DataFrame:
    """Return the ticker pairs whose ``returns`` have a Pearson correlation of at least ``threshold``.

    The false negative rate is at most ``miss_probability`` at the threshold, and much lower for stronger correlations.
    """
    if threshold <= 0 or miss_probability <= 0:
        raise ValueError("Hashing needs a threshold and a miss probability above 0.")
    series = materialize(series)
    lsh_params = Search.sized_for(series.count(), threshold, miss_probability)

    def compute_correlations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cosines = (to_unit_vectors(batch["a"]) * to_unit_vectors(batch["b"])).sum(
                axis=1
            )
            yield batch.select(["ticker_a", "ticker_b"]).append_column(
                "correlation", pa.array(np.minimum(cosines, 1))
            )

    similar_pairs = find_candidate_pairs(series, lsh_params, tile_series).filter(
        F.col("distance") <= lsh_params.max_distance
    )
    candidates = similar_pairs.select("ticker_a", "ticker_b").distinct()
    with_returns = candidates.join(series.toDF("ticker_a", "a"), "ticker_a").join(
        series.toDF("ticker_b", "b"), "ticker_b"
    )
    correlations = with_returns.mapInArrow(
        compute_correlations, "ticker_a string, ticker_b string, correlation double"
    )
    return correlations.filter(F.col("correlation") >= threshold)


def find_candidate_pairs(
    series: DataFrame, lsh_params: Search, tile_series: int = SERIES_PER_TILE
) -> DataFrame:
    """Return ``ticker_a``, ``ticker_b`` and the Hamming ``distance`` of their sketches, with one row per shared bucket."""

    def compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, rng = to_unit_vectors(batch["returns"]), np.random.default_rng(0)
            sign_bits = (
                vectors @ rng.standard_normal((vectors.shape[1], _SKETCH_BITS)) > 0
            )
            bit_samples = (
                rng.choice(_SKETCH_BITS, lsh_params.planes, replace=False)
                for _ in range(lsh_params.tables)
            )
            keys = np.column_stack(
                [
                    sign_bits[:, bits] @ (1 << np.arange(lsh_params.planes))
                    for bits in bit_samples
                ]
            )
            buckets = keys * lsh_params.tables + np.arange(lsh_params.tables)
            words = np.packbits(sign_bits, axis=1).view(np.int64).T.copy()
            yield pa.record_batch(
                {
                    "ticker": batch["ticker"],
                    "buckets": list(buckets),
                    **dict(zip(_SKETCH_COLUMNS, words)),
                }
            )

    schema = ", ".join(
        [
            "ticker string",
            "buckets array<long>",
            *(f"{word} long" for word in _SKETCH_COLUMNS),
        ]
    )
    entries = series.mapInArrow(compute_sketches, schema).select(
        "ticker", F.explode("buckets").alias("bucket"), *_SKETCH_COLUMNS
    )
    collisions = with_group_aggregates(
        entries, ["bucket"], "ticker", size=(F.sum, F.lit(1))
    ).filter(F.col("size") > 1)
    collisions = materialize(collisions)
    num_salts = F.ceil(F.col("size") / tile_series)
    salt = F.pmod(F.hash("ticker"), num_salts)
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    left = collisions.withColumns({"row": salt, "column": all_salts}).alias("a")
    right = collisions.withColumns({"row": all_salts, "column": salt}).alias("b")
    pairs = left.join(right, ["bucket", "row", "column"]).filter("a.ticker < b.ticker")
    hamming_distance = " + ".join(
        f"bit_count(a.{word} ^ b.{word})" for word in _SKETCH_COLUMNS
    )
    return pairs.selectExpr(
        "a.ticker AS ticker_a",
        "b.ticker AS ticker_b",
        f"{hamming_distance} AS distance",
    )


def to_unit_vectors(returns: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Mean-centre and L2-normalize each series, so that dot products between rows equal their correlations."""
    lists = (
        returns.combine_chunks() if isinstance(returns, pa.ChunkedArray) else returns
    )
    values = lists.flatten().to_numpy().reshape(len(lists), -1)
    values = values / np.abs(values).max(axis=1, keepdims=True)
    centred = values - values.mean(axis=1, keepdims=True)
    return centred / np.linalg.norm(centred, axis=1, keepdims=True)
