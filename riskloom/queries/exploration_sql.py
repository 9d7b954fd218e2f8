"""DuckDB statements of the results of :mod:`riskloom.queries.exploration`."""

from riskloom.plans.exploration import (
    CORRELATION_COLUMNS,
    KEY_CATEGORICAL_COLUMNS,
    KEY_NUMERIC_COLUMNS,
    RISK_SEGMENT_COLUMNS,
)
from riskloom.queries.features_sql import AGE, AGE_GROUP
from riskloom.queries.shared_sql import IS_FEATURE, cells_of, finite, unpivot_sql, ratio

_LABELLED_CELLS = f"""
{cells_of(["application_train"])},
labels AS (SELECT row_no, number::INTEGER AS target FROM cells WHERE column_name = 'target'),
labelled AS (SELECT * FROM cells JOIN labels USING (row_no) WHERE {IS_FEATURE})"""

_LABEL_CORRELATIONS = f"""
{_LABELLED_CELLS},
correlations AS (
    SELECT column_name AS feature, {finite("corr(number, target)")} AS correlation
    FROM labelled WHERE kind != 'string' GROUP BY column_name
),
ranked AS (
    SELECT *, IF(correlation IS NULL, NULL, row_number() OVER (
        ORDER BY round(abs(correlation), 12) DESC NULLS LAST, feature))::INTEGER AS place
    FROM correlations
)"""

_TRIMMED = f"""
numbers AS ({unpivot_sql("application_train", {c: finite(c) for c in KEY_NUMERIC_COLUMNS}, "sk_id_curr")}),
quartiles AS (
    SELECT feature, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
    FROM numbers GROUP BY feature
),
trimmed AS (
    SELECT * FROM numbers JOIN quartiles USING (feature)
    WHERE value BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
)"""


def _histogram_sql(source: str, keys: str, bins: int) -> str:
    return f"""
    ranges AS (
        SELECT {keys}, IF(min(value) = max(value), 0.5, 0) AS margin,
               min(value) - margin AS range_low, max(value) + margin AS range_high
        FROM {source} GROUP BY {keys}
    ),
    counts AS (
        SELECT {keys}, count(*) AS n,
               least(1 + floor(({bins} * (value - range_low)) / (range_high - range_low)), {bins})
                   AS bin_no
        FROM {source} JOIN ranges USING ({keys}) GROUP BY ALL
    )
    SELECT {keys}, bin_no::INTEGER AS bin_no, range_low, range_high, coalesce(n, 0) AS n_values
    FROM (SELECT *, unnest(range(1, {bins + 1})) AS bin_no FROM ranges)
    LEFT JOIN counts USING ({keys}, bin_no)"""


EXPLORE_APPLICATIONS = f"""
WITH {cells_of(["application_train"])}
SELECT max(row_no) AS n_rows, max(position)::INTEGER AS n_columns,
       (SELECT 100 * avg(1 - target) FROM application_train) AS pct_repaid,
       (SELECT 100 * avg(target) FROM application_train) AS pct_defaulted,
       count(*) FILTER (is_missing) AS missing_cells, 100 * missing_cells / count(*) AS missing_pct,
       (count(DISTINCT column_name) FILTER (is_missing))::INTEGER AS columns_with_missing,
       (count(DISTINCT column_name) FILTER (kind != 'string' AND {IS_FEATURE}))::INTEGER
           AS numeric_features,
       (count(DISTINCT column_name) FILTER (kind = 'string'))::INTEGER AS categorical_features,
       (SELECT count(DISTINCT sk_id_curr) FROM bureau) AS bureau_applicants,
       (SELECT count(DISTINCT sk_id_bureau) FROM bureau) AS bureau_loans,
       (SELECT count(*) FROM previous_application) AS previous_rows
FROM cells"""

CLASS_BALANCE = """
SELECT target, count(*) AS n_applicants, 100 * count(*) / sum(count(*)) OVER () AS pct
FROM application_train GROUP BY target"""

CATEGORY_VALUE_COUNTS = f"""
WITH {cells_of(["application_train", "bureau", "previous_application"])}
SELECT table_name, column_name, text AS category,
       row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, text)::INTEGER AS place,
       count(*) AS n_rows, count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share
FROM cells
WHERE text IS NOT NULL AND IF(table_name = 'application_train', column_name IN {KEY_CATEGORICAL_COLUMNS},
                              column_name IN ('credit_type', 'name_contract_status'))
GROUP BY table_name, column_name, text
QUALIFY place <= 10 OR column_name = 'name_contract_status'"""

IQR_FILTER = (
    f"WITH {_TRIMMED} SELECT feature, sk_id_curr, value AS feature_value FROM trimmed"
)

TRIMMED_HISTOGRAMS = f"WITH {_TRIMMED}, {_histogram_sql('trimmed', 'feature', 50)}"

HISTOGRAMS_BY_LABEL = f"""
WITH {_LABEL_CORRELATIONS},
strongest AS (
    SELECT feature, target, number AS value FROM labelled JOIN ranked ON column_name = feature
    WHERE place <= 20 AND number IS NOT NULL
),
{_histogram_sql("strongest", "feature, target", 30)}"""

_BOX_VALUES = {
    "credit": finite("amt_credit"),
    "log_income": f"ln(IF({finite('amt_income_total')} > -1, 1 + amt_income_total, NULL))",
    "age": "-days_birth::DOUBLE / 365.25",
}

BOX_STATS_BY_LABEL = f"""
WITH boxes AS (
    SELECT *, quantile_cont(value, 0.25) OVER box AS q1, quantile_cont(value, 0.5) OVER box AS q2,
           quantile_cont(value, 0.75) OVER box AS q3,
           value BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM ({unpivot_sql("application_train", _BOX_VALUES, "target")})
    WINDOW box AS (PARTITION BY feature, target)
)
SELECT feature, target, count(*) AS n_values, q1, q2, q3, min(value) FILTER (inside) AS whisker_low,
       max(value) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS n_outliers
FROM boxes GROUP BY ALL"""

CROSSTAB_BY_LABEL = f"""
WITH {_LABELLED_CELLS}
SELECT column_name, text AS category, count(*) FILTER (target = 0) AS n_repaid,
       count(*) FILTER (target = 1) AS n_defaulted, n_repaid / count(*) AS share_repaid,
       n_defaulted / count(*) AS share_defaulted,
       row_number() OVER (PARTITION BY column_name ORDER BY share_defaulted DESC, text)::INTEGER
           AS place
FROM labelled WHERE column_name IN {RISK_SEGMENT_COLUMNS} AND text IS NOT NULL
GROUP BY column_name, text"""

DEFAULT_RATE_BY_SEGMENT = f"""
WITH {_LABELLED_CELLS}
SELECT column_name, text AS segment, count(*) AS n_applicants, 100 * avg(target) AS default_pct
FROM labelled WHERE column_name != 'officer_note' AND text IS NOT NULL GROUP BY ALL"""

CORRELATION_MATRIX = f"""
WITH {cells_of(["application_train"])},
numbers AS (SELECT * FROM cells WHERE column_name IN {CORRELATION_COLUMNS})
SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.number + b.number) AS n_rows,
       {finite("corr(a.number, b.number)")} AS correlation
FROM numbers a JOIN numbers b USING (row_no) GROUP BY ALL"""

LABEL_CORRELATION = f"""
WITH {_LABEL_CORRELATIONS}
SELECT *, coalesce(place <= 10, false) AS in_top_ten,
       coalesce(place > max(place) OVER () - 10, false) AS in_bottom_ten
FROM ranked"""

RISK_BY_AGE_AND_ACTIVE_LOANS = f"""
WITH loans AS (
    SELECT sk_id_curr, bool_or(credit_active = 'Active') AS active,
           sum({finite("amt_credit_sum_debt")}) AS debt
    FROM bureau GROUP BY sk_id_curr
)
SELECT coalesce({AGE_GROUP}, 'unknown') AS age_group, coalesce(active, false) AS has_active_loan,
       count(*) AS n_applicants, 100 * avg(target) AS default_pct, avg(coalesce(debt, 0)) AS mean_debt
FROM (SELECT *, {AGE} AS age FROM application_train) LEFT JOIN loans USING (sk_id_curr)
GROUP BY ALL"""

_RATIOS = {
    "credit_income_ratio": ratio("amt_credit", "amt_income_total"),
    "income_annuity_ratio": ratio("amt_income_total", "amt_annuity"),
    "credit_goods_ratio": ratio("amt_credit", "amt_goods_price"),
}

RISK_BY_RATIO_DECILE = f"""
WITH placed AS (
    SELECT *, rank() OVER (PARTITION BY feature ORDER BY value) - 1 AS n_smaller,
           count(*) OVER (PARTITION BY feature) AS n
    FROM ({unpivot_sql("application_train", _RATIOS, "target")})
)
SELECT feature, (1 + 10 * n_smaller // n)::INTEGER AS decile, count(*) AS n_applicants,
       min(value) AS min_value, max(value) AS max_value, 100 * avg(target) AS default_pct
FROM placed GROUP BY ALL"""

RISK_BY_REPAYMENT_HISTORY = """
WITH graded AS (
    SELECT target,
        CASE WHEN sk_id_curr NOT IN (SELECT sk_id_curr FROM bureau) THEN 'none'
             WHEN sk_id_curr IN (
                 SELECT sk_id_curr FROM bureau WHERE credit_day_overdue > 0 OR sk_id_bureau IN (
                     SELECT sk_id_bureau FROM bureau_balance WHERE status = 'Overdue'))
             THEN 'overdue' ELSE 'clean' END AS bureau_history,
        CASE WHEN sk_id_curr NOT IN (SELECT sk_id_curr FROM previous_application) THEN 'none'
             WHEN sk_id_curr IN (
                 SELECT sk_id_curr FROM previous_application WHERE name_contract_status = 'Refused')
             THEN 'refused' ELSE 'clean' END AS application_history,
        CASE WHEN sk_id_curr NOT IN (SELECT sk_id_curr FROM installments_payments) THEN 'none'
             WHEN sk_id_curr IN (
                 SELECT sk_id_curr FROM installments_payments WHERE days_paid > days_due)
             THEN 'late' ELSE 'clean' END AS payment_history
    FROM application_train
)
SELECT bureau_history, application_history, payment_history, count(*) AS n_applicants,
       sum(target)::BIGINT AS n_defaulted, 100 * avg(target) AS default_pct
FROM graded GROUP BY ALL"""
