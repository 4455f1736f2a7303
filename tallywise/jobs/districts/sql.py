"""DuckDB reference query for the district job that can be expressed in SQL. Tests compare the Spark job with it.

The query computes all pairwise distances, so it is only suitable for small tables.
"""

LOCAL_OUTLIER_SCORES = """
WITH points AS (SELECT * FROM district_arrests WHERE COLUMNS(*) IS NOT NULL), links AS MATERIALIZED (
    SELECT a.district, b.district AS other,
        sqrt(round(pow(a.homicide_rate - b.homicide_rate, 2) + pow(a.assault_rate - b.assault_rate, 2)
            + pow(a.urban_pct - b.urban_pct, 2) + pow(a.robbery_rate - b.robbery_rate, 2), 9)) AS distance
    FROM points a JOIN points b ON a.district <> b.district
    QUALIFY row_number() OVER (PARTITION BY a.district ORDER BY distance, b.district) <= 20
), densities AS (
    SELECT district, 1 / (1e-10 + avg(greatest(distance, farthest))) AS density
    FROM links JOIN (SELECT district AS other, max(distance) AS farthest FROM links GROUP BY 1) USING (other)
    GROUP BY district
), scores AS (
    SELECT own.district, -avg(around.density) / own.density AS score
    FROM links JOIN densities own USING (district) JOIN densities around ON around.district = other
    GROUP BY own.district, own.density
)
SELECT *, round(score, 9) < (SELECT round(score, 9) FROM scores ORDER BY score LIMIT 1 OFFSET 3) AS is_outlier
FROM scores WHERE (SELECT count(*) FROM scores) >= 4"""
