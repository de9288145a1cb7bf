"""DuckDB reference SQL for the universe queries, run against views named after the landed tables."""

SCREENER_QUOTES = """
WITH answers AS (
    SELECT payload_id, fetched_at,
           json_extract(if(json_valid(payload), payload, NULL), '$.all_cryptocurrencies_us.quotes') AS quotes
    FROM screener_payloads
), entries AS (
    SELECT payload_id, fetched_at, unnest(json_extract(quotes, '$[*]')) AS quote,
           unnest(range(json_array_length(quotes)::BIGINT))::INT AS pos
    FROM answers WHERE json_type(quotes) = 'ARRAY'
)
SELECT payload_id, pos, fetched_at,
       quote->>'symbol' AS ticker, quote->>'longName' AS coin_full_name, quote->>'shortName' AS coin_name,
       CASE WHEN json_type(quote, '$.marketCap') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(quote->>'marketCap' AS BIGINT) END AS market_cap,
       pos < 250 AS in_limit
FROM entries
"""

ASSET_PROFILES = r"""
WITH answers AS (
    SELECT payload_id, fetched_at, if(json_valid(payload), payload, NULL) AS answer FROM profile_payloads
), entries AS (
    SELECT payload_id, fetched_at, unnest(json_keys(answer)) AS ticker,
           unnest(json_extract(answer, '$.*')) AS profile
    FROM answers WHERE json_type(answer) = 'OBJECT'
)
SELECT payload_id, ticker, fetched_at,
       coalesce(json_type(profile) = 'OBJECT', false) AS is_valid,
       CASE WHEN json_type(profile) = 'VARCHAR' THEN profile->>'$' END AS error_text,
       CASE WHEN regexp_full_match(profile->>'startDate', '\d{4}-\d\d?-\d\d?')
            THEN try_cast(profile->>'startDate' AS DATE) END AS start_date,
       profile->>'description' AS description
FROM entries
"""

REFRESHED_UNIVERSE = f"""
WITH quoted AS (
    SELECT * FROM ({SCREENER_QUOTES}) WHERE in_limit AND ticker IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY fetched_at DESC, payload_id DESC, pos) = 1
), profiled AS (
    SELECT * FROM ({ASSET_PROFILES})
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY fetched_at DESC, payload_id DESC) = 1
)
SELECT ticker, coin_full_name, coin_name, market_cap, start_date, description
FROM quoted JOIN profiled USING (ticker) WHERE is_valid
"""

REJECTED_SYMBOLS = f"""
WITH sent AS (
    SELECT ticker, fetched_at, true AS is_quote, in_limit FROM ({SCREENER_QUOTES}) WHERE ticker IS NOT NULL
    UNION ALL
    SELECT ticker, fetched_at, false, false FROM ({ASSET_PROFILES})
)
SELECT ticker,
       CASE WHEN NOT bool_or(is_quote) THEN 'not_quoted' WHEN NOT bool_or(in_limit) THEN 'beyond_limit'
            WHEN bool_and(is_quote) THEN 'no_profile' ELSE 'profile_error' END AS reason,
       count(*) FILTER (is_quote) AS quotes, count(*) FILTER (NOT is_quote) AS profiles,
       max(fetched_at) AS last_seen
FROM sent ANTI JOIN ({REFRESHED_UNIVERSE}) USING (ticker)
GROUP BY ticker
"""

UNIVERSE_CHANGES = f"""
WITH compared AS (
    SELECT coalesce(o.ticker, n.ticker) AS ticker, o.ticker IS NULL AS added, n.ticker IS NULL AS removed,
           o.coin_full_name IS NOT DISTINCT FROM n.coin_full_name
               AND o.coin_name IS NOT DISTINCT FROM n.coin_name
               AND o.start_date IS NOT DISTINCT FROM n.start_date
               AND o.description IS NOT DISTINCT FROM n.description AS same_details,
           o.market_cap AS old_cap, n.market_cap AS new_cap,
           o.start_date AS old_start, n.start_date AS new_start
    FROM stored_universe o FULL JOIN ({REFRESHED_UNIVERSE}) n ON o.ticker = n.ticker
)
SELECT ticker,
       CASE WHEN bool_or(added) THEN 'added' WHEN bool_or(removed) THEN 'removed'
            WHEN bool_or(same_details AND old_cap IS NOT DISTINCT FROM new_cap) THEN 'unchanged'
            WHEN bool_or(same_details) THEN 'cap_changed' ELSE 'details_changed' END AS status,
       max(old_cap) AS old_market_cap, max(new_cap) AS new_market_cap,
       min(old_start) AS old_start_date, min(new_start) AS new_start_date
FROM compared GROUP BY ticker
"""

MARKET_CAP_RANKING = f"""
WITH newest AS (
    SELECT timezone('UTC', fetched_at)::DATE AS quote_day, ticker, market_cap
    FROM ({SCREENER_QUOTES}) WHERE ticker IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY quote_day, ticker ORDER BY fetched_at DESC, payload_id DESC, pos) = 1
), ranked AS (
    SELECT *, (rank() OVER (PARTITION BY quote_day ORDER BY market_cap DESC))::INT AS cap_rank,
           market_cap / sum(market_cap) OVER (PARTITION BY quote_day) AS cap_share
    FROM newest WHERE market_cap > 0
)
SELECT today.*, before.cap_rank AS previous_rank
FROM ranked today
LEFT JOIN ranked before ON before.ticker = today.ticker AND before.quote_day = today.quote_day - 1
"""

COMBINED_QUOTES = f"""
SELECT *, 1 AS priority FROM ({SCREENER_QUOTES})
UNION ALL SELECT *, 0 FROM ({SCREENER_QUOTES.replace("screener_payloads", "screener_archive")})
"""

UNIVERSE_VERSIONS = f"""
WITH listed AS MATERIALIZED (
    SELECT *, make_timestamp(epoch_us(fetched_at))::DATE AS day FROM ({COMBINED_QUOTES})
    WHERE in_limit AND ticker IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ticker, day ORDER BY fetched_at DESC, payload_id DESC, pos, priority DESC) = 1
), days AS (
    SELECT day, row_number() OVER (ORDER BY day) AS number, lead(day) OVER (ORDER BY day) AS next_day
    FROM (SELECT DISTINCT day FROM listed)
), versions AS (
    SELECT ticker, min(day) AS valid_from, arg_max_null(next_day, day) AS valid_to, coin_full_name, coin_name,
           count(*)::INT AS refreshes
    FROM (SELECT *, number - row_number() OVER (PARTITION BY ticker, coin_full_name, coin_name ORDER BY day) AS run
          FROM listed JOIN days USING (day))
    GROUP BY ticker, coin_full_name, coin_name, run
)
SELECT v.*, CASE WHEN l.day IS NOT NULL THEN 'renamed' WHEN valid_to IS NOT NULL THEN 'dropped' END AS ended_by
FROM versions v LEFT JOIN listed l ON l.ticker = v.ticker AND l.day = v.valid_to
"""
