"""DuckDB reference query for the advertising job that can be expressed in SQL. Tests compare the Spark job with it."""

AD_SIMPLE_REGRESSION = """
SELECT count(*) AS campaigns, intercept, slope, avg(pow(error, 2)) AS mse, sqrt(mse) AS rmse, avg(abs(error)) AS mae,
    1 - mse / nullif(var_pop(units_sold), 0) AS r2,
    intercept + 150 * slope AS predicted_150, intercept + 500 * slope AS predicted_500
FROM (
    SELECT *, regr_intercept(units_sold, tv) OVER () AS intercept, regr_slope(units_sold, tv) OVER () AS slope,
        intercept + slope * tv - units_sold AS error
    FROM ad_campaigns WHERE tv IS NOT NULL AND units_sold IS NOT NULL
) GROUP BY intercept, slope HAVING min(tv) < max(tv)"""
