"""DuckDB statements of the results of :mod:`riskloom.queries.cleaning`."""

from riskloom.lending import APPLICATION_TABLES, SOURCE_TABLES
from riskloom.plans.exploration import KEY_CATEGORICAL_COLUMNS
from riskloom.queries.shared_sql import (
    APPLICANTS,
    IS_FEATURE,
    cells_of,
    finite,
    repeat_sql,
)

# Application table columns grouped by data type, in schema order.
_STRING_COLUMNS = (
    *KEY_CATEGORICAL_COLUMNS,
    "employer_name",
    "legacy_branch",
    "officer_note",
)
_DOUBLE_COLUMNS = """
    amt_income_total amt_credit amt_annuity amt_goods_price region_population_relative
    days_registration days_id_publish own_car_age ext_rating_1 ext_rating_2 ext_rating_3
    home_total_area home_living_area home_heated_area home_garage_area guarantor_income legacy_limit
    """.split()
_NUMERIC_COLUMNS = """
    cnt_children amt_income_total amt_credit amt_annuity amt_goods_price region_population_relative
    days_birth days_employed days_registration days_id_publish own_car_age flag_mobil flag_emp_phone
    flag_work_phone flag_cont_mobile flag_phone flag_email cnt_fam_members ext_rating_1 ext_rating_2
    ext_rating_3 home_total_area home_living_area home_heated_area home_garage_area guarantor_income
    legacy_limit
    """.split() + [f"flag_document_{number}" for number in range(2, 22)]

_APPLICANT_CELLS = f"""
{cells_of(APPLICATION_TABLES)},
ids AS (
    SELECT table_name, row_no, replace(table_name, 'application_', '') AS dataset,
           try_cast(cell AS BIGINT) AS sk_id_curr
    FROM cells WHERE column_name = 'sk_id_curr'
),
owned AS (SELECT * FROM cells JOIN ids USING (table_name, row_no) WHERE {IS_FEATURE})"""

_BOUNDED_CELLS = f"""
{_APPLICANT_CELLS},
bounded AS (
    SELECT *, avg(number) OVER c - 3 * nullif(stddev_samp(number) OVER c, 0) AS low,
           avg(number) OVER c + 3 * nullif(stddev_samp(number) OVER c, 0) AS high
    FROM owned WHERE kind = 'floating' WINDOW c AS (PARTITION BY dataset, column_name)
)"""


def _pivot_columns_sql(columns: list[str] | tuple[str, ...]) -> str:
    return repeat_sql("max(value) FILTER (column_name = '{0}') AS {0}", columns)


PREPROCESS_TABLES = f"""
WITH {cells_of(SOURCE_TABLES)},
counts AS (SELECT table_name, column_name, text, count(text) AS n FROM cells GROUP BY ALL),
modes AS (
    SELECT table_name, column_name, coalesce(first(text ORDER BY n DESC, text), 'Unknown') AS mode
    FROM counts GROUP BY ALL
),
filled AS (
    SELECT *, median(number) OVER c AS fill_number, IF(kind = 'string', mode, NULL) AS fill_text,
           IF(kind = 'string', dense_rank() OVER (c ORDER BY coalesce(text, mode)) - 1, NULL) AS code
    FROM cells JOIN modes USING (table_name, column_name) WHERE {IS_FEATURE}
    WINDOW c AS (PARTITION BY table_name, column_name)
)
SELECT table_name, column_name, count(*) AS n_rows,
       count(coalesce(code, fill_number)) FILTER (is_missing) AS n_filled, fill_number, fill_text,
       max(code) + 1 AS n_levels, avg(coalesce(code, number, fill_number)) AS mean_after
FROM filled GROUP BY ALL"""

IMPUTE_NUMERIC = f"""
WITH {_APPLICANT_CELLS},
fills AS (
    SELECT column_name, unnest(['median', 'mean', 'zero']) AS strategy,
           unnest([median(number), avg(number), 0]) AS fill
    FROM owned WHERE dataset = 'train' GROUP BY column_name
)
SELECT strategy, dataset, sk_id_curr, {_pivot_columns_sql(_NUMERIC_COLUMNS)}
FROM (SELECT *, coalesce(number, fill) AS value FROM owned JOIN fills USING (column_name))
GROUP BY ALL"""

IMPUTE_CATEGORICAL = f"""
WITH {_APPLICANT_CELLS},
counts AS (SELECT column_name, text, count(text) AS n FROM owned WHERE dataset = 'train' GROUP BY ALL),
fills AS (
    SELECT column_name, unnest(['mode', 'missing']) AS strategy,
           unnest([coalesce(first(text ORDER BY n DESC, text), 'Unknown'), 'Missing']) AS fill
    FROM counts GROUP BY column_name
)
SELECT strategy, dataset, sk_id_curr, {_pivot_columns_sql(_STRING_COLUMNS)}
FROM (SELECT *, coalesce(text, fill) AS value FROM owned JOIN fills USING (column_name))
GROUP BY ALL"""

ZSCORE_OUTLIER_COUNTS = f"""
WITH {_BOUNDED_CELLS}
SELECT dataset, column_name, count(number) AS n_values, avg(number) AS mean_value,
       stddev_samp(number) AS std_value, count(*) FILTER (number < low) AS n_low,
       count(*) FILTER (number > high) AS n_high
FROM bounded GROUP BY ALL"""

ZSCORE_CLIP = f"""
WITH {_BOUNDED_CELLS},
clipped AS (
    SELECT *, CASE WHEN number > high THEN high
                   WHEN number < low THEN IF(clip_to = 'nearer', low, high)
                   ELSE number END AS value
    FROM (SELECT *, unnest(['nearer', 'upper']) AS clip_to FROM bounded)
)
SELECT clip_to, dataset, sk_id_curr, {_pivot_columns_sql(_DOUBLE_COLUMNS)} FROM clipped GROUP BY ALL"""

ZSCORE_REMOVE = f"""
WITH {_BOUNDED_CELLS}
SELECT dataset, sk_id_curr, {_pivot_columns_sql(_DOUBLE_COLUMNS)}
FROM (SELECT *, number AS value FROM bounded) GROUP BY dataset, sk_id_curr
HAVING count(*) FILTER (number < low OR number > high) = 0"""

LABEL_ENCODE = f"""
WITH {_APPLICANT_CELLS},
levels AS (
    SELECT column_name, text, row_number() OVER (PARTITION BY column_name ORDER BY text) - 1 AS code
    FROM owned WHERE dataset = 'train' AND text IS NOT NULL GROUP BY column_name, text
),
sizes AS (SELECT column_name, count(*) AS k FROM levels GROUP BY column_name),
coded AS (
    SELECT *, IF(text IS NULL, -1, coalesce(code, k, 0)) AS value
    FROM owned LEFT JOIN levels USING (column_name, text) LEFT JOIN sizes USING (column_name)
)
SELECT dataset, sk_id_curr, {_pivot_columns_sql(_STRING_COLUMNS)} FROM coded GROUP BY ALL"""

ONE_HOT_ENCODE = f"""
WITH {_APPLICANT_CELLS},
chosen AS (SELECT * FROM owned WHERE column_name IN {KEY_CATEGORICAL_COLUMNS}),
levels AS (
    SELECT column_name, text FROM chosen WHERE dataset = 'train' AND text IS NOT NULL
    GROUP BY column_name, text QUALIFY text > min(text) OVER (PARTITION BY column_name)
),
flags AS (
    SELECT *, column_name || '_' || text AS flag_name, row_number() OVER (
        ORDER BY list_position({list(KEY_CATEGORICAL_COLUMNS)}, column_name), text)::INTEGER AS flag_no
    FROM levels
),
sizes AS (SELECT column_name, count(*) AS n FROM levels GROUP BY column_name)
SELECT dataset, sk_id_curr, column_name, flag_name, flag_no, coalesce(n, 0)::INTEGER AS n_flags
FROM chosen LEFT JOIN flags USING (column_name, text) LEFT JOIN sizes USING (column_name)"""

ASSEMBLE_FEATURE_VECTORS = f"""
WITH {_APPLICANT_CELLS}, {APPLICANTS},
means AS (SELECT column_name, avg(number) AS mean FROM owned WHERE dataset = 'train' GROUP BY ALL)
SELECT dataset, sk_id_curr, target,
       coalesce(list(coalesce(number, mean) ORDER BY position) FILTER (mean IS NOT NULL), []) AS features
FROM owned JOIN means USING (column_name) JOIN applicants USING (dataset, sk_id_curr)
GROUP BY ALL"""

DROP_SPARSE_AND_CONSTANT_COLUMNS = f"""
WITH {cells_of(["application_train"])}
SELECT column_name, count(*) FILTER (is_missing) / count(*) AS null_share,
       count(DISTINCT text) + count(DISTINCT number + 0) <= 1 AS is_constant,
       NOT is_constant AND null_share <= 0.8 AS kept_at_80,
       NOT is_constant AND null_share <= 0.9 AS kept_at_90
FROM cells WHERE {IS_FEATURE} GROUP BY column_name"""

DROP_CORRELATED_COLUMNS = f"""
WITH {cells_of(["application_train"])},
filled AS (
    SELECT row_no, column_name, dense_rank() OVER (ORDER BY position)::INTEGER AS column_no,
           coalesce(number, median(number) OVER (PARTITION BY column_name)) AS value
    FROM cells WHERE {IS_FEATURE} AND kind != 'string'
),
pairs AS (
    SELECT later.column_name, later.column_no, earlier.column_name AS other,
           earlier.column_no AS other_no, abs({finite("corr(later.value, earlier.value)")}) AS strength
    FROM filled later LEFT JOIN filled earlier
      ON later.row_no = earlier.row_no AND earlier.column_no < later.column_no
    GROUP BY ALL
)
SELECT column_name, column_no, max(strength) AS max_correlation,
       coalesce(max_correlation > 0.9, false) AS dropped,
       arg_min(other, other_no) FILTER (strength > 0.9) AS first_match
FROM pairs GROUP BY column_name, column_no"""

TRAIN_TEST_ALIGNMENT = f"""
WITH {_APPLICANT_CELLS},
marked AS (
    SELECT *, IF(bool_or(dataset = 'train') OVER (PARTITION BY column_name, text), NULL, text)
        AS unseen
    FROM owned
)
SELECT column_name, row_number() OVER (ORDER BY max(position))::INTEGER AS column_no,
       avg(is_missing::INTEGER) FILTER (dataset = 'train') AS train_null_share,
       avg(is_missing::INTEGER) FILTER (dataset = 'test') AS test_null_share,
       IF(kind = 'string', count(DISTINCT unseen), NULL) AS n_unseen_values,
       IF(kind = 'string', count(unseen), NULL) AS n_unseen_rows
FROM marked GROUP BY column_name, kind"""
