"""DuckDB reference queries for the review jobs. The tests compare the Spark output against them."""

REVIEW_VOTE_SCORES = """
SELECT review_id, product_id, votes_valid, 2 * u - n AS vote_difference, if(u = 0, 0, u / n) AS vote_ratio,
    if(u = 0, 0, (2 * u + z * z - z * sqrt(z * z + 4 * u * (n - u) / n)) / (2 * (n + z * z))) AS wilson_score
FROM (
    SELECT *, coalesce(helpful_yes BETWEEN 0 AND total_vote, false) AS votes_valid,
        if(votes_valid, helpful_yes, NULL) AS u, total_vote AS n, 1.959963984540054::DOUBLE AS z
    FROM product_reviews
)"""

TOP_REVIEWS = f"""
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY wilson_score DESC, review_id)::INT AS place,
    review_id, overall, summary, helpful_yes, total_vote - helpful_yes AS helpful_no,
    vote_difference, vote_ratio, wilson_score
FROM ({REVIEW_VOTE_SCORES}) JOIN product_reviews USING (review_id, product_id)
WHERE votes_valid QUALIFY place <= 20"""

PRODUCT_TIME_WEIGHTED_RATING = """
SELECT product_id, count(*) AS reviews, avg(overall) AS mean_rating,
    avg(overall) FILTER (day_diff <= q[1]) AS mean_1,
    avg(overall) FILTER (day_diff > q[1] AND day_diff <= q[2]) AS mean_2,
    avg(overall) FILTER (day_diff > q[2] AND day_diff <= q[3]) AS mean_3,
    avg(overall) FILTER (day_diff > q[3]) AS mean_4,
    0.28 * mean_1 + 0.26 * mean_2 + 0.24 * mean_3 + 0.22 * mean_4 AS weighted_rating
FROM product_reviews
JOIN (SELECT product_id, quantile_cont(day_diff, [0.25, 0.5, 0.75]) AS q FROM product_reviews GROUP BY 1)
    USING (product_id)
GROUP BY product_id"""

REVIEW_DATE_FEATURES = """
SELECT review_id,
    if(regexp_full_match(review_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), try_cast(review_time AS DATE), NULL)
        AS review_date,
    year(review_date)::INT AS review_year, month(review_date)::INT AS review_month, 2024 - review_year AS year_diff,
    12 * year_diff + 3 - review_month AS month_diff, dayname(review_date) AS day_name
FROM product_reviews"""
