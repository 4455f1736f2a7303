"""DuckDB reference queries for the retail jobs. The tests compare the Spark output against them."""

_REQUIRED_NOT_NULL = """stock_code IS NOT NULL AND description IS NOT NULL AND quantity IS NOT NULL AND price IS NOT NULL
    AND customer_id IS NOT NULL AND country IS NOT NULL"""
_SALES = f"SELECT * FROM invoice_lines WHERE {_REQUIRED_NOT_NULL} AND NOT contains(invoice, 'C')"
_ROUNDED_TOTAL = "coalesce(round(sum(quantity * price::DECIMAL(18, 6)), 2), 0)::DOUBLE"


def _elapsed_days_sql(start: str, end: str) -> str:
    return f"floor((epoch_us({end}) - epoch_us({start})) / 86400e6)::BIGINT"


def _rfm_segments_sql(condition: str, as_of: str) -> str:
    def quintile_sql(metric: str) -> str:
        thresholds = (
            f"round(quantile_cont({metric}, {q}) OVER (), 7)"
            for q in (0.2, 0.4, 0.6, 0.8)
        )
        return (
            "(1 + "
            + " + ".join(f"({metric} > {threshold})::INT" for threshold in thresholds)
            + ")"
        )

    return f"""
WITH metrics AS (
    SELECT customer_id, {_elapsed_days_sql("max(invoice_date)", f"TIMESTAMP '{as_of}'")} AS recency,
        count(DISTINCT invoice) AS frequency, {_ROUNDED_TOTAL} AS monetary
    FROM ({_SALES}) WHERE {condition} GROUP BY customer_id HAVING monetary > 0
), ranked AS (
    SELECT *, row_number() OVER (ORDER BY frequency, customer_id) AS place FROM metrics
), scores AS (
    SELECT * EXCLUDE (place), 6 - {quintile_sql("recency")} AS recency_score, {quintile_sql("place")} AS frequency_score,
        {quintile_sql("monetary")} AS monetary_score
    FROM ranked
)
SELECT *, CASE
    WHEN recency_score <= 2 AND frequency_score <= 2 THEN 'hibernating'
    WHEN recency_score <= 2 AND frequency_score <= 4 THEN 'at_risk'
    WHEN recency_score <= 2 THEN 'cant_loose'
    WHEN recency_score = 3 AND frequency_score <= 2 THEN 'about_to_sleep'
    WHEN recency_score = 3 AND frequency_score = 3 THEN 'need_attention'
    WHEN recency_score <= 4 AND frequency_score >= 4 THEN 'loyal_customers'
    WHEN frequency_score = 1 THEN if(recency_score = 4, 'promising', 'new_customers')
    WHEN frequency_score <= 3 THEN 'potential_loyalists'
    ELSE 'champions' END AS segment
FROM scores"""


RFM_SEGMENTS = _rfm_segments_sql("true", "2011-12-11")

RFM_SEGMENT_PROFILE = f"""
SELECT segment, count(*) AS customers, avg(recency) AS mean_recency, avg(frequency) AS mean_frequency,
    avg(monetary) AS mean_monetary
FROM ({RFM_SEGMENTS}) GROUP BY segment"""

CUSTOMER_FREQUENCY_RANKS = f"""
SELECT customer_id, frequency, concat(recency_score, frequency_score) AS rfm_code, segment,
    row_number() OVER (ORDER BY frequency, customer_id) AS frequency_rank
FROM ({RFM_SEGMENTS})"""

RFM_YEARLY_MERGE = f"""
SELECT customer_id, earlier.segment AS earlier_segment, later.recency, later.frequency, later.monetary, later.segment
FROM ({_rfm_segments_sql("sheet = '2009-2010'", "2010-12-11")}) earlier
FULL JOIN ({RFM_SEGMENTS}) later USING (customer_id)"""

CUSTOMER_METRICS = f"""
SELECT customer_id, min(invoice_date) AS first_purchase, max(invoice_date) AS last_purchase,
    {_elapsed_days_sql("max(invoice_date)", "TIMESTAMP '2011-12-11'")} AS recency, count(DISTINCT invoice) AS frequency,
    {_ROUNDED_TOTAL} AS monetary
FROM ({_SALES}) GROUP BY customer_id"""

LIFETIME_SUMMARY = f"""
WITH purchases AS ({_SALES} AND quantity > 0 AND price > 0),
caps AS (
    SELECT 2.5 * quantile_cont(quantity, 0.99) - 1.5 * quantile_cont(quantity, 0.01) AS most,
        2.5 * quantile_cont(price, 0.99) - 1.5 * quantile_cont(price, 0.01) AS dearest
    FROM purchases
)
SELECT customer_id, count(DISTINCT invoice) AS frequency,
    {_elapsed_days_sql("min(invoice_date)", "max(invoice_date)")} / 7 AS recency_weeks,
    {_elapsed_days_sql("min(invoice_date)", "TIMESTAMP '2011-12-11'")} / 7 AS age_weeks,
    sum(least(quantity, (SELECT most FROM caps)) * least(price, (SELECT dearest FROM caps))) / frequency AS monetary
FROM purchases GROUP BY customer_id HAVING frequency > 1"""

TOP_PRODUCTS = """
SELECT row_number() OVER (ORDER BY units DESC, description)::INT AS place, *
FROM (
    SELECT description, coalesce(sum(quantity), 0)::BIGINT AS units, count(*) AS line_count
    FROM invoice_lines WHERE description IS NOT NULL GROUP BY description
) QUALIFY place <= 5"""

INVOICE_TOTALS = f"SELECT invoice, count(*) AS line_count, {_ROUNDED_TOTAL} AS total FROM invoice_lines GROUP BY invoice"
