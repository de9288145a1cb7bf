"""Streaming jobs for raw price rows.

State is stored in tables rather than in a stateful operator. This allows a micro-batch to be deduplicated
to one bar per day before any shuffle, regardless of how often a ticker was fetched, and lets the stream
reuse the same indicator expressions as the batch jobs.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, StructField, StructType

from tickerloom.operators.bars import (
    KEY_COLUMNS,
    DEDUP_ORDER,
    VALUE_COLUMNS,
    clean_histories,
    deduplicate_by_latest_fetch,
    get_latest_bars,
    filter_by_tickers,
    get_valid_rows,
)
from tickerloom.operators.indicators import (
    LATER_BARS,
    STATE,
    add_indicators,
    from_state,
    lookback,
    state_type,
    with_state,
    without_spare_state,
)
from tickerloom.operators.rows import get_max_row_per_key
from tickerloom.sources import schemas
from tickerloom.sources.catalog import Catalog
from tickerloom.sources.scratch import staged
from tickerloom.sources.tables import FolderTable, Partition, Table
from tickerloom.streaming.batches import start_stream

# Earlier deliveries take priority during deduplication. Previously accepted rows get the highest priority.
_ALREADY_ACCEPTED_SENTINEL = 2**63 - 1
# Store each ticker's trailing bars in one row, so a batch can upsert its tickers without affecting others.
_TAIL_BAR_SCHEMA = schemas.extend(schemas.BARS, **{STATE: state_type()})
_TAILS_SCHEMA = StructType(
    [schemas.BARS["ticker"], StructField("bars", ArrayType(_TAIL_BAR_SCHEMA))]
)


class IndicatorStream:
    """Streaming version of the daily job that computes indicators incrementally without rereading history.

    A delivery is the set of rows sharing a ``fetched_at`` value. Deliveries must arrive atomically and in
    chronological order. A bar is accepted only if it is dated after all of its ticker's bars from earlier
    deliveries, so the output is append-only and late or corrected bars are dropped. The stream can take
    over a table from the batch jobs, but must be its only writer from then on.
    """

    def __init__(self, catalog: Catalog):
        self.prices = catalog.prices()
        partitions = [Partition.by_hash("ticker", catalog.buckets)]
        self.tails = catalog.folder(
            "stream_ticker_tails", _TAILS_SCHEMA, ["ticker"], partitions=partitions
        )
        self.checkpoint = catalog.checkpoint("indicators")
        # Loaded history with tail bars marked, keyed by the table version containing only that history.
        self._loaded: dict[str, DataFrame] = {}

    def load_history(self, raw_df: DataFrame) -> None:
        """Load full histories as the first delivery, unless the table or stream is already initialized."""
        if self.prices.version() is None and self.tails.version() is None:
            indicators_df = add_indicators(clean_histories(raw_df), tail=lookback())
            if isinstance(self.prices, FolderTable):
                written_df = self.prices.append(indicators_df)
                self._loaded = {self.prices.version(): written_df}
            else:
                self.prices.append_once(indicators_df, "history")

    def start(self, raw_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the stream, resuming the previous run or initializing state from the current prices table."""
        if self.tails.version() is None:
            state_df = self._loaded.get(self.prices.version())
            if state_df is None:
                state_df = _ends(
                    self.prices.read().selectExpr(
                        *KEY_COLUMNS, *VALUE_COLUMNS, "false AS is_new"
                    )
                )
            self.tails.replace(_collect_tail_bars(state_df))
        return start_stream(raw_df, self.extend, self.checkpoint, interval)

    def extend(self, batch_df: DataFrame, label: str) -> None:
        """Append a micro-batch's accepted bars, then upsert its tickers' tail bars for subsequent batches."""
        with staged(batch_df.selectExpr("symbol AS ticker").distinct()) as tickers_df:
            tails_df = filter_by_tickers(
                self.tails.read_near(tickers_df), tickers_df
            ).select(F.inline("bars"))
            with staged(_ends(_get_accepted_bars(tails_df, batch_df))) as state_df:
                self.prices.append_once(from_state(state_df, "is_new"), label)
                self.tails.upsert(_collect_tail_bars(state_df))


def _ends(bars_df: DataFrame) -> DataFrame:
    return without_spare_state(
        with_state(bars_df, "is_new", keep_last=lookback()), "is_new", lookback()
    )


def _collect_tail_bars(state_df: DataFrame) -> DataFrame:
    tails_df = state_df.filter(F.col(LATER_BARS) < lookback())
    return tails_df.groupBy("ticker").agg(
        F.collect_list(F.struct(*_TAIL_BAR_SCHEMA.names)).alias("bars")
    )


def _get_accepted_bars(tails_df: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Return the tail bars and newly accepted bars, as if deliveries were processed sequentially."""
    incoming_df = get_valid_rows(raw_df).select(
        *KEY_COLUMNS, *VALUE_COLUMNS, (-F.unix_micros("fetched_at")).alias("_earliness")
    )
    combined_df = tails_df.withColumn(
        "_earliness", F.lit(_ALREADY_ACCEPTED_SENTINEL)
    ).unionByName(incoming_df, allowMissingColumns=True)
    deduplicated_df = get_max_row_per_key(
        combined_df, KEY_COLUMNS, ("_earliness", *DEDUP_ORDER)
    )
    # A bar is late if an earlier delivery contained a later date for the same ticker.
    running_max_earliness = F.max("_earliness").over(
        Window.partitionBy("ticker").orderBy(F.desc("date"))
    )
    return (
        deduplicated_df.withColumn(
            "_on_time", F.col("_earliness") == running_max_earliness
        )
        .filter("_on_time")
        .select(
            *KEY_COLUMNS,
            *VALUE_COLUMNS,
            STATE,
            (F.col("_earliness") != _ALREADY_ACCEPTED_SENTINEL).alias("is_new")
        )
    )


def start_snapshot_stream(
    raw_df: DataFrame, snapshot: Table, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain each ticker's latest 30 bars as last fetched. Late rows are accepted and replays are idempotent."""

    def merge_batch(batch_df: DataFrame, label: str) -> None:
        snapshot.replace(
            get_latest_bars(
                deduplicate_by_latest_fetch(snapshot.read().unionByName(batch_df))
            )
        )

    return start_stream(
        get_valid_rows(raw_df).select(snapshot.schema.names),
        merge_batch,
        checkpoint,
        interval,
    )
