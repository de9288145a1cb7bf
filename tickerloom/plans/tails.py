"""Lets a daily run cost as much as the new bars, not as much as the whole price table."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from tickerloom.operators.bars import (
    KEY_COLUMNS,
    DEDUP_ORDER,
    VALUE_COLUMNS,
    filter_by_tickers,
)
from tickerloom.operators.indicators import (
    LATER_BARS,
    STATE,
    lookback,
    state_type,
    with_state,
)
from tickerloom.operators.rows import get_max_row_per_key
from tickerloom.sources import schemas
from tickerloom.sources.catalog import Catalog
from tickerloom.sources.scratch import materialize, staged
from tickerloom.sources.tables import Table


class Tails:
    """The last bars of every ticker in the price table with their indicator state, which stand in for its history.

    This is only a cache. It records the version of the table that it describes. Jobs that are given it keep it
    current; after any other write, or a stop half way, the next daily run rebuilds it. ``reach`` is how many bars
    back a fetch may begin; the default leaves room for two one-month fetches.
    """

    def __init__(self, catalog: Catalog, reach: int = 62):
        self.reach = reach
        self.length = reach + lookback()
        added = {STATE: state_type(), LATER_BARS: IntegerType()}
        self._table = catalog.folder(
            f"daily_tails_{self.length}", schemas.extend(schemas.BARS, **added)
        )

    def rebuild(self, prices: Table) -> DataFrame:
        """Make the tails from the whole table, and return them."""
        return self._table.replace(
            self._cut(self._ends(prices.read())), prices.version()
        )

    def adopt(self, written: DataFrame, prices: Table) -> DataFrame:
        """Take the tails from the rows that have just replaced the table, if they are marked there, and return them."""
        if STATE not in written.columns:
            return self.rebuild(prices)
        return self._table.replace(self._cut(written), prices.version())

    def current(self, prices: Table) -> DataFrame:
        """The tails of the table as it is now."""
        return self._table.read() if self._describes(prices) else self.rebuild(prices)

    @contextmanager
    def unstored(
        self, prices: Table, fetched: DataFrame, tracked: DataFrame
    ) -> Iterator[DataFrame]:
        """Stage a bar for each day of the ``tracked`` tickers that the ``fetched`` rows have and the table lacks.

        Fetches overlap, so most of their days are stored, and these are dropped ahead of the shuffle that picks a
        day's row. The table is asked only if a day is older than its ticker's tail.
        """
        # Within a run of consecutive days, a bar's date plus the number of later bars stays the same.
        runs = self.current(prices).groupBy(
            F.col("ticker").alias("_ticker"), F.date_add("date", LATER_BARS)
        )
        bounds = (
            F.min("date").alias("_from"),
            F.max("date").alias("_to"),
            F.max(LATER_BARS).alias("_depth"),
        )
        same_ticker = F.col("ticker") == F.col("_ticker")
        day = F.col("date")

        def unknown(days: DataFrame) -> DataFrame:
            in_run = same_ticker & day.between(F.col("_from"), F.col("_to"))
            return filter_by_tickers(days, tracked).join(known, in_run, "left_anti")

        with (
            staged(
                runs.agg(*bounds).select("_ticker", "_from", "_to", "_depth")
            ) as known,
            staged(
                get_max_row_per_key(fetched, KEY_COLUMNS, DEDUP_ORDER, only=unknown)
            ) as rest,
        ):
            starts = known.filter(F.col("_depth") == self.length - 1)
            older = rest.join(starts, same_ticker & (day < F.col("_from")), "left_semi")
            if older.isEmpty():
                yield rest
            else:
                with (
                    staged(older.select(*KEY_COLUMNS)) as asked,
                    staged(asked.subtract(prices.unstored(asked))) as stored,
                ):
                    yield rest.join(stored, list(KEY_COLUMNS), "left_anti")

    def histories(
        self, prices: Table, fetched: DataFrame, tracked: DataFrame
    ) -> DataFrame:
        """Enough stored bars to place the ``fetched`` rows of the ``tracked`` tickers.

        That is a ticker's tail, unless it gains a bar beyond the tail's reach. A tail of less than the full length
        is a whole history, and can take a bar of any age.
        """
        if prices.version() is None and self._table.label() is None:
            return prices.read()
        tails = self.current(prices)
        marks = tails.filter(
            F.col(LATER_BARS).isin(self.reach, self.length - 1)
        ).groupBy("ticker")
        reaches = marks.agg(
            F.when(F.count("*") == 2, F.max("date")).alias("oldest_day")
        )
        old = (
            fetched.select(*KEY_COLUMNS)
            .distinct()
            .join(reaches, "ticker")
            .filter(F.col("date") < F.col("oldest_day"))
        )
        if old.isEmpty():
            return tails
        # Written out, these few tickers have a known size, so the table is filtered instead of shuffled.
        unserved = materialize(
            prices.unstored(materialize(filter_by_tickers(old, tracked))).select(
                "ticker"
            )
        )
        served = tails.join(unserved, "ticker", "left_anti")
        return served.unionByName(
            filter_by_tickers(prices.read_near(unserved), unserved),
            allowMissingColumns=True,
        )

    def save(self, ends: DataFrame, prices: Table) -> None:
        """Renew the tails of the tickers in ``ends``, rows of :func:`with_state`, after a write to them alone."""
        if prices.version() is not None:
            # Written out, the tickers have a known size, so the old tails are filtered instead of shuffled.
            with staged(
                ends.filter(F.col(LATER_BARS) == 0).select("ticker")
            ) as renewed:
                others = self._table.read().join(renewed, "ticker", "left_anti")
                self._table.replace(
                    self._cut(ends).unionByName(others), prices.version()
                )

    @contextmanager
    def renewing(self, prices: Table, tickers: DataFrame) -> Iterator[None]:
        """Keep the tails current across a write within the block that touches only the staged ``tickers``."""
        was_current = self._describes(prices)
        yield
        if was_current:
            stored = filter_by_tickers(
                prices.read_near(tickers.select("ticker")), tickers
            )
            self.save(materialize(self._ends(stored)), prices)

    def _describes(self, prices: Table) -> bool:
        version = prices.version()
        return version is not None and self._table.label() == version

    def _ends(self, stored: DataFrame) -> DataFrame:
        return with_state(
            stored.selectExpr(*KEY_COLUMNS, *VALUE_COLUMNS, "false AS is_new"),
            "is_new",
            keep_last=self.length,
        )

    def _cut(self, ends: DataFrame) -> DataFrame:
        state = f"if({LATER_BARS} = {self.length - 1}, {STATE}, NULL) AS {STATE}"
        return ends.filter(F.col(LATER_BARS) < self.length).selectExpr(
            *KEY_COLUMNS, *VALUE_COLUMNS, state, LATER_BARS
        )
