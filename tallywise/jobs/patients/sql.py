"""DuckDB reference queries that the tests compare the patient Spark jobs against.

The two k-NN queries compute all pairwise distances between patients, so they only suit small tables.
"""

from tallywise.jobs.patients.exploration import MEASUREMENTS

_UNPIVOTED_MEASUREMENTS = " UNION ALL ".join(
    f"SELECT outcome, '{m}' AS column_name, {m}::DOUBLE AS x FROM patients"
    for m in MEASUREMENTS
)

FEATURES_BY_OUTCOME = f"""
SELECT outcome, column_name, count(*) AS patient_count, 100 * count(*) / (SELECT count(*) FROM patients) AS share_pct,
    avg(x) AS mean
FROM ({_UNPIVOTED_MEASUREMENTS}) GROUP BY outcome, column_name"""

MEASUREMENT_HISTOGRAMS = f"""
WITH cells AS (SELECT * FROM ({_UNPIVOTED_MEASUREMENTS}) WHERE x IS NOT NULL), ranges AS (
    SELECT column_name, if(min(x) = max(x), 0.5, 0) AS pad, min(x) - pad AS lo, max(x) + pad AS hi FROM cells GROUP BY 1
)
SELECT column_name, bin_no, lo + (hi - lo) * (bin_no - 1) / 20 AS lower_edge,
    lo + (hi - lo) * bin_no / 20 AS upper_edge,
    count(*) FILTER (least(1 + floor(round(20 * (x - lo) / (hi - lo), 9)), 20) = bin_no) AS value_count
FROM (SELECT *, unnest(range(1, 21))::INT AS bin_no FROM ranges) JOIN cells USING (column_name)
GROUP BY column_name, bin_no, lo, hi"""

MEASUREMENT_ROC_CURVES = f"""
WITH counts AS (
    SELECT column_name, x AS threshold, sum(outcome) AS ill, sum(1 - outcome) AS well
    FROM ({_UNPIVOTED_MEASUREMENTS}) WHERE x IS NOT NULL GROUP BY ALL
), points AS (
    SELECT column_name, threshold,
        sum(ill) OVER above / nullif(sum(ill) OVER whole, 0) AS true_positive_rate,
        sum(well) OVER above / nullif(sum(well) OVER whole, 0) AS false_positive_rate,
        well * (sum(ill) OVER above - ill / 2) / nullif(sum(ill) OVER whole * sum(well) OVER whole, 0) AS strip
    FROM counts WINDOW whole AS (PARTITION BY column_name), above AS (PARTITION BY column_name ORDER BY threshold DESC)
)
SELECT * EXCLUDE (strip), sum(strip) OVER (PARTITION BY column_name) AS roc_auc FROM points"""

_Z_SCORE = (
    "coalesce(({0} - avg({0}) OVER ()) / nullif(stddev_pop({0}) OVER (), 0), 0) AS {0}"
)
_STANDARDISED = f"""
SELECT patient_id, outcome,
    {", ".join(map(_Z_SCORE.format, MEASUREMENTS))},
    ntile(5) OVER (PARTITION BY outcome ORDER BY patient_id) AS fold
FROM patients WHERE COLUMNS(*) IS NOT NULL"""
_DISTANCE_WINDOW = f"""PARTITION BY a.patient_id
    ORDER BY round({" + ".join(f"pow(a.{m} - b.{m}, 2)" for m in MEASUREMENTS)}, 9), b.patient_id"""

DIABETES_KNN_SCORES = f"""
WITH points AS MATERIALIZED ({_STANDARDISED})
SELECT patient_id, outcome, avg(vote) AS probability, (probability > 0.5)::BIGINT AS predicted
FROM (
    SELECT a.patient_id, a.outcome, b.outcome AS vote FROM points a, points b
    QUALIFY row_number() OVER ({_DISTANCE_WINDOW}) <= 5
) GROUP BY patient_id, outcome"""

DIABETES_KNN_SEARCH = f"""
WITH points AS MATERIALIZED ({_STANDARDISED}), votes AS (
    SELECT a.fold, a.outcome, row_number() OVER nearest AS k, avg(b.outcome) OVER nearest AS share
    FROM points a JOIN points b ON a.fold <> b.fold WINDOW nearest AS ({_DISTANCE_WINDOW}) QUALIFY k BETWEEN 2 AND 49
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY k, fold ORDER BY share)
        + (count(*) OVER (PARTITION BY k, fold, share) - 1) / 2 AS mean_rank
    FROM votes
), folds AS (
    SELECT k, avg(((share > 0.5) = (outcome = 1))::INT) AS accuracy, sum(outcome) AS ill,
        2 * count(*) FILTER (share > 0.5 AND outcome = 1) / (count(*) FILTER (share > 0.5) + ill) AS f1_score,
        (sum(mean_rank * outcome) - ill * (ill + 1) / 2) / (ill * (count(*) - ill)) AS roc_auc
    FROM ranked GROUP BY k, fold
)
SELECT k::INT AS k, avg(accuracy) AS accuracy, avg(f1_score) AS f1_score, avg(roc_auc) AS roc_auc,
    row_number() OVER (ORDER BY round(avg(accuracy), 9) DESC, k) = 1 AS is_best
FROM folds GROUP BY k"""
