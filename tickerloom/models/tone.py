"""Lexicon-based sentiment (tone) scores for articles, with daily aggregates for each mentioned ticker."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.dates import utc_day
from tickerloom.operators.mentions import TEXT_COLUMNS, find_ticker_mentions


def _words(text: str) -> frozenset[str]:
    return frozenset(text.split())


@dataclass(frozen=True)
class Lexicon:
    """Lowercase sentiment words and symbols, plus negations that flip the polarity of the next two tokens.

    The defaults cover common English market vocabulary. Pass custom word lists for other languages.
    """

    positive: frozenset[str] = _words(
        """adopt adopted adoption adopts advance advanced advances approval approve approved approves
        beat beats boom booming boost boosted boosts breakout breakthrough bull bullish bulls climb
        climbed climbing climbs confidence gain gained gains grew grow growing grows growth improve
        improved improves inflow inflows jump jumped jumps milestone optimism optimistic outperform
        outperformed outperforms partnership profit profitable profits rallied rallies rally rebound
        rebounded rebounds recover recovered recovers recovery rise rises rising rose soar soared
        soaring soars strong stronger success successful surge surged surges surging upgrade upgraded
        upside win wins won 📈 🚀"""
    )
    negative: frozenset[str] = _words(
        """attack attacked ban bankrupt bankruptcy banned bans bear bearish bears breach collapse
        collapsed collapses crackdown crash crashed crashes crisis decline declined declines delist
        delisted downgrade downside drop dropped drops dump dumped exploit exploited fail failed fails
        failure fall falling falls fear fears fell fined fraud hack hacked hacks halt halted insolvent
        lawsuit liquidated liquidation liquidations lose loses loss losses lost outage outflow outflows
        panic plunge plunged plunges reject rejected rejects sank scam selloff sink sinks slump slumped
        slumps stolen sued theft tumble tumbled tumbles warning warns weak weaker 📉"""
    )
    negations: frozenset[str] = _words(
        "aren't can't cannot didn't doesn't don't hasn't isn't never no not wasn't without won't"
    )


# The title is a stronger sentiment signal than a sentence of the summary.
TITLE_WEIGHT = 2

_CLAUSE_DELIMITERS = ".,;:!?"


def with_tone(articles: DataFrame, lexicon: Lexicon = Lexicon()) -> DataFrame:
    """Add ``tone`` in [-1, 1] from word counts: (positive - negative) / (positive + negative), or 0 if none match."""
    title, summary = (_tokenize(F.col(name)) for name in TEXT_COLUMNS)
    tokens = F.concat(
        F.flatten(F.array_repeat(F.array_append(title, "."), TITLE_WEIGHT)), summary
    )
    polarity_df = articles.withColumn("_tokens", tokens).withColumn(
        "_signs", _token_polarities(F.col("_tokens"), lexicon)
    )
    net_polarity = F.aggregate("_signs", F.lit(0), lambda acc, x: acc + x)
    return polarity_df.select(
        *articles.columns,
        F.zeroifnull(F.try_divide(net_polarity, F.size("_signs"))).alias("tone"),
    )


def aggregate_tone_by_ticker(
    articles: DataFrame, universe: DataFrame, lexicon: Lexicon = Lexicon()
) -> DataFrame:
    """Aggregate article counts and tone by mentioned ticker and day.

    ``date`` is the UTC collection date, which avoids look-ahead bias when joining to the price table.
    ``reach_weighted_tone`` weights each article by its views and is null if no article has any views.
    """
    scored_articles = with_tone(articles, lexicon).withColumn(
        "date", utc_day(F.col("news_collection_time"))
    )
    tone = F.col("tone")
    views = F.greatest("reach", F.lit(0))
    return (
        find_ticker_mentions(scored_articles, universe)
        .groupBy("ticker", "date")
        .agg(
            F.count("*").alias("articles"),
            F.count_if(tone > 0).alias("positive_articles"),
            F.count_if(tone < 0).alias("negative_articles"),
            F.sum(tone).alias("total_tone"),
            F.avg(tone).alias("mean_tone"),
            F.try_sum(views).alias("reach"),
            F.try_divide(F.sum(tone * views), F.sum(views.cast("double"))).alias(
                "reach_weighted_tone"
            ),
        )
    )


def _tokenize(text: Column) -> Column:
    """Split text into lowercase words, symbols and clause delimiters."""
    normalized = F.translate(
        F.lower(F.coalesce(text, F.lit(""))), "\N{RIGHT SINGLE QUOTATION MARK}", "'"
    )
    return F.regexp_extract_all(
        normalized,
        F.lit(rf"[\p{{L}}\p{{N}}]++(?:'t\b)?|[\p{{So}}{_CLAUSE_DELIMITERS}]"),
        0,
    )


def _token_polarities(tokens: Column, lexicon: Lexicon) -> Column:
    """Return the polarity (1 or -1) of each sentiment token. Negation does not cross clause boundaries."""

    def get_polarity(token: Column, position: Column) -> Column:
        prev_token = F.get(tokens, position - 1)
        prev_prev_token = F.get(tokens, position - 2)
        negations = sorted(lexicon.negations)
        is_negated = prev_token.isin(negations) | (
            prev_prev_token.isin(negations) & ~prev_token.isin(*_CLAUSE_DELIMITERS)
        )
        base_polarity = F.when(token.isin(sorted(lexicon.positive)), 1).when(
            token.isin(sorted(lexicon.negative)), -1
        )
        return base_polarity * F.when(is_negated, -1).otherwise(1)

    return F.array_compact(F.transform(tokens, get_polarity))
