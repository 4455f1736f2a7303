"""DuckDB reference queries that the tests use to validate the house Spark jobs."""

from tallywise.jobs.houses.features import AMENITIES
from tallywise.sources.tables import HOUSES


def _cell_struct_sql(position: int, column: str, data_type: str) -> str:
    label, value = (column, "NULL") if data_type == "string" else ("NULL", column)
    return (
        f"{{column_no: {position}, column_name: '{column}', data_type: '{data_type}', is_text: {data_type == 'string'},"
        f" label: {label}::VARCHAR, x: {value}::DOUBLE, gap: {column} IS NULL}}"
    )


HOUSE_CELLS = f"""
SELECT house_id, sale_price,
    unnest([{", ".join(_cell_struct_sql(i, *field) for i, field in enumerate(HOUSES.types.items(), start=1))}], recursive := true)
FROM houses"""

_BASE_CTES = f"""
WITH cells AS MATERIALIZED ({HOUSE_CELLS}), facts AS (
    SELECT column_name, any_value(is_text) AS textual, count(DISTINCT label) + count(DISTINCT x) AS levels,
        count(*) FILTER (gap) AS missing, count(*) AS total
    FROM cells GROUP BY column_name
)"""
_IS_FEATURE = "column_name NOT IN ('house_id', 'sale_price')"

COLUMN_ROLES = f"""{_BASE_CTES}
SELECT column_name, levels AS distinct_values,
    if(textual, if(levels > 20, 'high_cardinality', 'categorical'), if(levels < 10, 'numeric_categorical', 'numeric'))
        AS column_role,
    if(textual AND levels = 2, 'label', if(levels BETWEEN 3 AND 10, 'one_hot', 'none')) AS encoder
FROM facts"""

NUMERIC_SUMMARY = f"""{_BASE_CTES}
SELECT column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS minimum,
    {", ".join(f"quantile_cont(x, {p / 100}) AS q{p:02d}" for p in (5, *range(10, 100, 10), 95, 99))},
    max(x) AS maximum, 100 * std / nullif(mean, 0) AS variation_pct, variation_pct > 35 AS dispersed
FROM cells WHERE column_name <> 'house_id' GROUP BY column_name HAVING count(DISTINCT x) >= 10"""

CATEGORY_TARGET_SUMMARY = f"""{_BASE_CTES}
SELECT column_name, coalesce(label, x::BIGINT::VARCHAR) AS level_name, count(*) AS house_count,
    100 * count(*) / max(total) AS share_pct, count(sale_price) AS priced,
    round_even(avg(sale_price), 0)::BIGINT AS mean_price, round_even(median(sale_price), 0)::BIGINT AS median_price
FROM cells JOIN facts USING (column_name)
WHERE NOT gap AND levels <= if(is_text, 20, 9) AND {_IS_FEATURE} GROUP BY 1, 2"""

RARE_ENCODE = f"""{_BASE_CTES}
SELECT column_name, if(100 * holders < total, 'Rare', label) AS level_name, count(DISTINCT label) AS source_levels,
    count(*) AS house_count, count(*) / max(total) AS share, avg(sale_price) AS mean_price
FROM (SELECT *, count(*) OVER (PARTITION BY column_name, label) AS holders FROM cells) JOIN facts USING (column_name)
WHERE label IS NOT NULL GROUP BY 1, 2"""

OUTLIER_REPORT = f"""{_BASE_CTES}, fences AS (
    SELECT column_name, quantile_cont(x, 0.1) AS low, quantile_cont(x, 0.9) AS high,
        round(low - 1.5 * (high - low), 9) AS lower_fence, round(high + 1.5 * (high - low), 9) AS upper_fence
    FROM cells WHERE {_IS_FEATURE} GROUP BY column_name HAVING count(DISTINCT x) >= 10
)
SELECT column_name, lower_fence, upper_fence, count(*) FILTER (x < lower_fence) AS below,
    count(*) FILTER (x > upper_fence) AS above, below + above > 0 AS has_outliers
FROM cells JOIN fences USING (column_name) GROUP BY 1, 2, 3"""

MISSING_TABLE = f"""{_BASE_CTES}
SELECT column_name, row_number() OVER (ORDER BY missing DESC, column_name)::INT AS place, missing,
    total - missing AS present, round_even(10000 * missing / total, 0) / 100 AS missing_pct,
    (sum(missing) OVER ())::BIGINT AS total_missing,
    total - (SELECT count(DISTINCT house_id) FROM cells WHERE gap) AS complete_rows
FROM facts WHERE missing > 0"""

MISSING_PATTERNS = f"""{_BASE_CTES}
SELECT missing_columns, missing_count, count(*) AS house_count
FROM (
    SELECT coalesce(string_agg(column_name, ',' ORDER BY column_no) FILTER (gap), '') AS missing_columns,
        count(*) FILTER (gap)::INT AS missing_count
    FROM cells GROUP BY house_id
) GROUP BY ALL"""

MISSING_CORRELATION = f"""{_BASE_CTES},
flags AS (SELECT * FROM cells JOIN facts USING (column_name) WHERE missing BETWEEN 1 AND total - 1)
SELECT a.column_name AS column_a, b.column_name AS column_b, count(*) FILTER (a.gap AND b.gap) AS both_missing,
    round(corr(a.gap::INT, b.gap::INT), 9) AS correlation
FROM flags a JOIN flags b ON a.house_id = b.house_id AND a.column_no < b.column_no GROUP BY 1, 2"""

_PAIRS = """
SELECT a.column_name AS column_a, b.column_name AS column_b, a.column_no AS no_a, b.column_no AS no_b,
    count(a.x + b.x) AS pairs,
    if(regr_sxx(a.x, b.x) > 0 AND regr_syy(a.x, b.x) > 0, round(corr(a.x, b.x), 9), NULL) AS correlation
FROM numbers a JOIN numbers b USING (house_id) GROUP BY 1, 2, 3, 4"""

CORRELATION_MATRIX = f"""{_BASE_CTES}, numbers AS (
    SELECT * FROM cells JOIN facts USING (column_name) WHERE NOT is_text AND levels >= 10 AND column_no > 1
), matrix AS ({_PAIRS}), leaders AS (
    SELECT column_b FROM matrix WHERE column_a = 'sale_price' AND correlation IS NOT NULL
    ORDER BY abs(correlation) DESC, column_b LIMIT 10
)
SELECT column_a, column_b, pairs, correlation, column_a IN (FROM leaders) AND column_b IN (FROM leaders) AS in_top_ten
FROM matrix"""

CORRELATED_COLUMNS = f"""{_BASE_CTES}, numbers AS (SELECT * FROM cells WHERE NOT is_text AND {_IS_FEATURE})
SELECT column_b AS column_name, count(*)::INT AS partners,
    first(column_a ORDER BY abs(correlation) DESC, no_a) AS strongest_partner,
    first(correlation ORDER BY abs(correlation) DESC, no_a) AS correlation
FROM ({_PAIRS}) WHERE no_a < no_b AND abs(correlation) > 0.7 GROUP BY column_b"""

HOUSE_AUTO_IMPUTE = f"""{_BASE_CTES}, modes AS (
    SELECT DISTINCT ON (column_name) column_name, label FROM cells WHERE label IS NOT NULL
    GROUP BY column_name, label ORDER BY column_name, count(*) DESC, label
), medians AS (SELECT column_name, median(x) AS middle FROM cells GROUP BY column_name)
SELECT column_name,
    CASE WHEN column_name IN {AMENITIES} THEN 'constant' WHEN column_name = 'sale_price' OR levels = 0 THEN 'none'
        WHEN NOT textual THEN 'median' WHEN levels < 17 THEN 'mode' ELSE 'none' END AS fill_method,
    CASE fill_method WHEN 'constant' THEN 'No' WHEN 'mode' THEN label END AS fill_text,
    if(fill_method = 'median', middle, NULL) AS fill_number,
    missing AS missing_before, if(fill_method = 'none', missing, 0) AS missing_after
FROM facts LEFT JOIN modes USING (column_name) JOIN medians USING (column_name) WHERE missing > 0"""

HOUSE_DERIVED_FEATURES = """
SELECT house_id, COLUMNS(* EXCLUDE (house_id))::DOUBLE FROM (
    SELECT house_id, first_flr_sf * gr_liv_area AS first_living, garage_area * gr_liv_area AS garage_living,
        first_flr_sf + second_flr_sf AS total_floor, bsmt_fin_sf1 + bsmt_fin_sf2 AS total_bsmt_fin,
        open_porch_sf + enclosed_porch + screen_porch + three_ssn_porch + wood_deck_sf AS porch_area,
        total_floor + total_bsmt_sf AS total_house_area, gr_liv_area + total_bsmt_sf AS total_sq_feet,
        gr_liv_area / nullif(lot_area, 0) AS lot_ratio, total_house_area / nullif(lot_area, 0) AS area_ratio,
        garage_area / nullif(lot_area, 0) AS garage_lot_ratio,
        mas_vnr_area / nullif(total_house_area, 0) AS veneer_ratio,
        lot_area - first_flr_sf - garage_area - porch_area - wood_deck_sf AS free_area,
        overall_qual * overall_cond AS overall_grade, year_remod_add - year_built AS restoration,
        yr_sold - year_built AS house_age, yr_sold - year_remod_add AS restoration_age,
        garage_yr_blt - year_built AS garage_age, abs(garage_yr_blt - year_remod_add) AS garage_restoration_age,
        yr_sold - garage_yr_blt AS garage_sold, coalesce(overall_qual, 0) + coalesce(overall_cond, 0) AS total_qual
    FROM houses
)"""
