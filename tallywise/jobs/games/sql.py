"""DuckDB reference queries for the game jobs. Tests compare the Spark jobs with them."""

GAME_REVENUE_BREAKDOWN = """
SELECT breakdown, level_1, level_2, count(*) AS purchases, count(price) AS priced,
    coalesce(sum(price), 0)::BIGINT AS revenue, avg(price) AS mean_price
FROM (
    SELECT 'country' AS breakdown, country AS level_1, '' AS level_2, price FROM game_purchases
    UNION ALL SELECT 'device', device, '', price FROM game_purchases
    UNION ALL SELECT 'price', price::VARCHAR, '', price FROM game_purchases
    UNION ALL SELECT 'country_device', country, device, price FROM game_purchases
) WHERE level_1 IS NOT NULL AND level_2 IS NOT NULL GROUP BY ALL"""

GAME_PRICE_PIVOT = """
SELECT country, avg(price) FILTER (device = 'android') AS android, avg(price) FILTER (device = 'ios') AS ios,
    avg(price) FILTER (device = 'web') AS web, count(DISTINCT device)::INT AS devices
FROM game_purchases WHERE country IS NOT NULL AND price IS NOT NULL AND device IN ('android', 'ios', 'web')
GROUP BY country"""

_ATTRIBUTES_NOT_NULL = (
    "country IS NOT NULL AND device IS NOT NULL AND sex IS NOT NULL AND age IS NOT NULL"
)
_PERSONA_KEY = f"""upper(country || '_' || device || '_' || sex || '_' || CASE
    WHEN age < 1 THEN NULL WHEN age <= 18 THEN '0_18' WHEN age <= 23 THEN '19_23' WHEN age <= 30 THEN '24_30'
    WHEN age <= 40 THEN '31_40'
    ELSE '41_' || (SELECT max(age) FROM game_purchases WHERE {_ATTRIBUTES_NOT_NULL} AND price IS NOT NULL) END)"""

PERSONA_SEGMENTS = f"""
WITH means AS (
    SELECT country, device, sex, age, avg(price) AS price
    FROM game_purchases WHERE {_ATTRIBUTES_NOT_NULL} AND price IS NOT NULL AND age >= 1 GROUP BY ALL
), personas AS (
    SELECT persona, round(avg(price), 9) AS mean_price FROM (SELECT {_PERSONA_KEY} AS persona, price FROM means) GROUP BY 1
)
SELECT persona, mean_price,
    CASE WHEN mean_price > quantile_cont(mean_price, 0.75) OVER () THEN 'A'
        WHEN mean_price > quantile_cont(mean_price, 0.5) OVER () THEN 'B'
        WHEN mean_price > quantile_cont(mean_price, 0.25) OVER () THEN 'C' ELSE 'D' END AS segment,
    CASE WHEN 3 * mean_price > min(mean_price) OVER () + 2 * max(mean_price) OVER () THEN 'high'
        WHEN 3 * mean_price > 2 * min(mean_price) OVER () + max(mean_price) OVER () THEN 'middle'
        ELSE 'low' END AS price_band
FROM personas"""

PERSONA_LOOKUP = f"""
SELECT kinds.*, segment, mean_price AS expected_price
FROM (
    SELECT *, {_PERSONA_KEY} AS persona
    FROM (SELECT country, device, sex, age, count(*) AS newcomers FROM game_purchases WHERE {_ATTRIBUTES_NOT_NULL} GROUP BY ALL)
) kinds LEFT JOIN ({PERSONA_SEGMENTS}) USING (persona)"""
