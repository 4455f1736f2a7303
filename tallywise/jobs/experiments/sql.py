"""DuckDB reference queries that the tests compare the Spark jobs with. The p-values cannot be expressed in SQL."""

_PEARSON = "if(min(tip) < max(tip) AND min(net) < max(net), corr(tip, net), NULL)"

TIP_CORRELATION = f"""
WITH bills AS (
    SELECT restaurant_id, round(total_bill - tip, 2) AS net, if(total_bill IS NULL, NULL, tip) AS tip
    FROM restaurant_bills
)
SELECT restaurant_id, count(net) AS bills, {_PEARSON} AS correlation,
    (SELECT {_PEARSON} FROM bills) AS overall_correlation
FROM bills GROUP BY restaurant_id"""

BOX_STATS = """
WITH cells AS (
    SELECT 'age' AS column_name, age AS x FROM passengers
    UNION ALL SELECT 'fare', fare FROM passengers
    UNION ALL SELECT 'total_bill', total_bill FROM restaurant_bills
), boxes AS (
    SELECT column_name, quantile_cont(x, 0.25) AS q1, median(x) AS median, quantile_cont(x, 0.75) AS q3,
        round(q1 - 1.5 * (q3 - q1), 9) AS low, round(q3 + 1.5 * (q3 - q1), 9) AS high
    FROM cells GROUP BY column_name
)
SELECT column_name, count(x) AS n, q1, median, q3, min(x) FILTER (x >= low) AS lower_whisker,
    max(x) FILTER (x <= high) AS upper_whisker, count(*) FILTER (x < low OR x > high) AS outliers
FROM cells JOIN boxes USING (column_name) WHERE x IS NOT NULL GROUP BY column_name, q1, median, q3"""
