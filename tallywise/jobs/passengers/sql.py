"""DuckDB reference queries that the tests use to validate the passenger Spark jobs."""


def _outlier_bound_sql(column: str, quantile: float, opposite_quantile: float) -> str:
    return f"round(2.5 * quantile_cont({column}, {quantile}) OVER () - 1.5 * quantile_cont({column}, {opposite_quantile}) OVER (), 9)"


OUTLIER_TREATMENT = f"""
SELECT passenger_id, coalesce(age NOT BETWEEN age_low AND age_high, false) AS age_outlier,
    coalesce(fare NOT BETWEEN fare_low AND fare_high, false) AS fare_outlier,
    NOT (age_outlier OR fare_outlier) AS kept,
    CASE WHEN age < age_low THEN age_low WHEN age > age_high THEN age_high ELSE age END AS age_capped,
    CASE WHEN fare < fare_low THEN fare_low WHEN fare > fare_high THEN fare_high ELSE fare END AS fare_capped
FROM (
    SELECT *, {_outlier_bound_sql("age", 0.25, 0.75)} AS age_low, {_outlier_bound_sql("age", 0.75, 0.25)} AS age_high,
        {_outlier_bound_sql("fare", 0.25, 0.75)} AS fare_low, {_outlier_bound_sql("fare", 0.75, 0.25)} AS fare_high
    FROM passengers
)"""

MISSING_VS_TARGET = """
SELECT column_name, is_missing, count(*) AS passenger_count, avg(label) AS survival_rate
FROM (
    UNPIVOT (SELECT survived AS label, COLUMNS(*) IS NULL FROM passengers)
    ON COLUMNS(* EXCLUDE (label)) INTO NAME column_name VALUE is_missing
) GROUP BY column_name, is_missing QUALIFY bool_or(is_missing) OVER (PARTITION BY column_name)"""

IMPUTE_SIMPLE = """
SELECT passenger_id, coalesce(age, 0) AS age_zero, coalesce(age, avg(age) OVER ()) AS age_mean,
    coalesce(age, median(age) OVER ()) AS age_median,
    coalesce(age, if(sex IS NULL, NULL, avg(age) OVER (PARTITION BY sex))) AS age_by_sex,
    coalesce(embarked, 'missing') AS embarked_marked,
    coalesce(embarked, (
        SELECT embarked FROM passengers WHERE embarked IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
    )) AS embarked_mode
FROM passengers"""

SCALE_AND_BIN_AGE = """
SELECT passenger_id, (age - avg(age) OVER ()) / coalesce(nullif(stddev_pop(age) OVER (), 0), 1) AS age_standard,
    (age - median(age) OVER ())
        / coalesce(nullif(quantile_cont(age, 0.75) OVER () - quantile_cont(age, 0.25) OVER (), 0), 1) AS age_robust,
    (age - min(age) OVER ()) / coalesce(nullif(max(age) OVER () - min(age) OVER (), 0), 1) AS age_minmax,
    1 + (age > round(quantile_cont(age, 0.2) OVER (), 9))::INT + (age > round(quantile_cont(age, 0.4) OVER (), 9))::INT
      + (age > round(quantile_cont(age, 0.6) OVER (), 9))::INT + (age > round(quantile_cont(age, 0.8) OVER (), 9))::INT
        AS age_quintile
FROM passengers"""

PASSENGER_DERIVED_FEATURES = r"""
SELECT passenger_id, (cabin IS NOT NULL)::INT AS has_cabin, length(full_name)::INT AS name_length,
    len(string_split(full_name, ' '))::INT AS name_words,
    len(regexp_extract_all(full_name, '(^|[ \t\n\v\f\r])Dr'))::INT AS name_dr,
    nullif(regexp_extract(full_name, ' ([A-Za-z]+)\.', 1), '') AS title, sib_sp + parch + 1 AS family_size,
    CASE WHEN family_size = 1 THEN 'YES' WHEN family_size > 1 THEN 'NO' END AS is_alone, age * pclass AS age_pclass,
    ['young', 'mature', 'senior'][1 + (age >= 18)::INT + (age >= 56)::INT] AS age_cat,
    if(sex IN ('male', 'female'), ['young', 'mature', 'senior'][1 + (age > 21)::INT + (age >= 50)::INT] || sex, NULL)
        AS sex_cat
FROM passengers"""

PASSENGER_LEVEL_CODES = """
WITH cells AS (
    SELECT passenger_id, unnest(['sex', 'ticket', 'cabin', 'embarked']) AS column_name, unnest(range(4)) AS column_no,
        unnest([sex, ticket, cabin, embarked]) AS level_name
    FROM passengers
), coded AS (
    SELECT *, dense_rank() OVER (PARTITION BY column_no ORDER BY level_name NULLS LAST) - 1 AS label_code FROM cells
), flags AS (
    SELECT column_no, level_name, row_number() OVER (ORDER BY column_no, level_name) - 1 AS flag_no
    FROM coded WHERE label_code > 0 AND level_name IS NOT NULL GROUP BY column_no, level_name
)
SELECT passenger_id, column_name, level_name, label_code, flag_no, (SELECT count(*) FROM flags) AS flag_count
FROM coded LEFT JOIN flags USING (column_no, level_name)"""
