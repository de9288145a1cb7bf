"""DuckDB reference SQL for the queries on the article store and its topic."""

from tickerloom.queries.bars_sql import CLEAN_BARS
from tickerloom.queries.prices_sql import BACKFILLED_PRICES

COMPACTED_STORE = """
SELECT *, count(*) OVER url AS stored_rows, count(DISTINCT news_id) OVER url AS ids,
       count(DISTINCT page_path) OVER url AS pages
FROM stored_news WHERE news_url IS NOT NULL
WINDOW url AS (PARTITION BY news_url)
QUALIFY row_number() OVER (url ORDER BY news_collection_time, news_id) = 1
"""

VALID_MESSAGES = """
WITH texts AS (
    SELECT *, try(decode(message_value)) AS text FROM topic_messages
), documents AS (
    SELECT *, if(json_valid(text), text, NULL) AS document FROM texts
)
SELECT topic_offset, topic_partition, sent_at, document->>'news_id' AS news_id, document->>'news_url' AS news_url
FROM documents WHERE json_type(document, '$.news_id') = 'VARCHAR' AND json_type(document, '$.news_url') = 'VARCHAR'
"""

TOPIC_RECONCILIATION = f"""
WITH stored AS (
    SELECT news_id, news_url AS stored_url, count(*) AS stored_rows FROM stored_news GROUP BY news_id, news_url
), sent AS (
    SELECT news_id, count(*) AS messages, list(DISTINCT news_url) AS urls, min(sent_at) AS first_sent_at
    FROM ({VALID_MESSAGES}) GROUP BY news_id
)
SELECT news_id, stored_url, coalesce(stored_rows, 0) AS stored_rows, coalesce(messages, 0) AS messages,
       CASE WHEN stored.stored_rows IS NULL THEN 'not_stored' WHEN stored_url IS NULL THEN 'no_url'
            WHEN urls IS NULL THEN 'not_published' WHEN urls <> [stored_url] THEN 'url_mismatch'
            ELSE 'matched' END AS status,
       first_sent_at
FROM stored FULL JOIN sent USING (news_id)
"""

MISSING_MESSAGES = f"""
SELECT DISTINCT news_id, news_url, news_id AS message_key,
       json_object('news_id', news_id, 'news_url', news_url)::VARCHAR AS message_value
FROM stored_news ANTI JOIN ({VALID_MESSAGES}) USING (news_id) WHERE news_url IS NOT NULL
"""

AUTHOR_REACH = f"""
SELECT *, (rank() OVER (PARTITION BY month_start ORDER BY total_reach DESC))::INT AS reach_rank
FROM (
    SELECT date_trunc('month', publish_time)::DATE AS month_start, author_url,
           first(author_name ORDER BY reach DESC NULLS LAST, news_url) AS author_name, count(*) AS articles,
           sum(coalesce(reach, 0))::BIGINT AS total_reach,
           first(news_url ORDER BY reach DESC NULLS LAST, news_url) AS top_url
    FROM ({COMPACTED_STORE}) WHERE author_url IS NOT NULL AND publish_time IS NOT NULL
    GROUP BY month_start, author_url
)
"""

TICKER_MENTIONS = f"""
WITH articles AS ({COMPACTED_STORE}), words AS (
    SELECT news_url, true AS is_title, unnest(regexp_extract_all(title, '[A-Za-z0-9]+')) AS word FROM articles
    UNION ALL
    SELECT news_url, false, unnest(regexp_extract_all(source_article_description, '[A-Za-z0-9]+')) FROM articles
)
SELECT news_url, ticker, count(*)::INT AS mentions, bool_or(is_title) AS in_title, publish_time, reach
FROM words JOIN articles USING (news_url)
JOIN (SELECT DISTINCT ticker FROM stored_universe) ON word = split_part(ticker, '-', 1)
GROUP BY news_url, ticker, publish_time, reach
"""

PRICE_REACTION = f"""
WITH bars AS MATERIALIZED ({CLEAN_BARS})
SELECT news_url, m.ticker, publish_time, b.date AS before_date, b.close AS before_close,
       a.date AS after_date, a.close AS after_close, 100 * (a.close / nullif(b.close, 0) - 1) AS price_change
FROM (SELECT * FROM ({TICKER_MENTIONS}) WHERE publish_time IS NOT NULL) m
ASOF LEFT JOIN bars b ON m.ticker = b.ticker AND publish_time > b.date
ASOF LEFT JOIN bars a ON m.ticker = a.ticker AND publish_time < a.date
"""

NEWS_ATTENTION = f"""
WITH news AS (
    SELECT ticker, timezone('UTC', news_collection_time)::DATE AS day, m.reach
    FROM ({TICKER_MENTIONS}) m JOIN ({COMPACTED_STORE}) USING (news_url)
)
SELECT p.ticker, date, close, daily_return, relative_strength_index,
       count(*) FILTER (day = date) AS articles_today, count(*) FILTER (day > date - 7) AS articles_7d,
       coalesce(sum(reach) FILTER (day > date - 7), 0)::BIGINT AS reach_7d,
       (date - max(day))::INT AS days_since_news
FROM ({BACKFILLED_PRICES}) p LEFT JOIN news ON news.ticker = p.ticker AND day <= date
GROUP BY p.ticker, date, close, daily_return, relative_strength_index
"""
