"""DuckDB statements of the results of :mod:`riskloom.queries.features`."""

from riskloom.queries.shared_sql import APPLICANTS, finite, repeat_sql, ratio

AGE = "round_even((0 - days_birth)::DOUBLE / 365.25, 0)"
AGE_GROUP = """
    CASE WHEN age BETWEEN 1 AND 25 THEN '18-25' WHEN age BETWEEN 26 AND 35 THEN '26-35'
         WHEN age BETWEEN 36 AND 45 THEN '36-45' WHEN age BETWEEN 46 AND 55 THEN '46-55'
         WHEN age BETWEEN 56 AND 65 THEN '56-65' WHEN age BETWEEN 66 AND 100 THEN '65+' END"""

_AGGREGATES = {
    "mean": "avg",
    "min": "min",
    "max": "max",
    "sum": "sum",
    "var": "var_samp",
}


def _aggregates_sql(
    prefix: str, expr: str, statistics: str, zero_for: str | None = None
) -> str:
    """Build ``<prefix>_<statistic>`` aggregates, coalescing those in ``zero_for`` (default: all) to 0."""
    return ",\n".join(
        f"coalesce({_AGGREGATES[s]}({expr}), {0 if s in (zero_for or s) else 'NULL'}) AS {prefix}_{s}"
        for s in statistics.split()
    )


def _standard_aggregates_sql(
    columns: str, prefix: str = "", zero_for: str | None = None
) -> str:
    return ",\n".join(
        _aggregates_sql(
            prefix + column, finite(column), "mean min max sum var", zero_for
        )
        for column in columns.split()
    )


def _mode_sql(column: str, table: str, fallback: str) -> str:
    return f"""coalesce((
        SELECT {column} FROM {table} m WHERE m.sk_id_curr = a.sk_id_curr AND {column} IS NOT NULL
        GROUP BY {column} ORDER BY count(*) DESC, {column} LIMIT 1), '{fallback}')"""


def _group_by_applicant_sql(history_table: str) -> str:
    return f"""
    FROM (SELECT dataset, sk_id_curr FROM applicants) a
    LEFT JOIN {history_table} h ON a.sk_id_curr = h.sk_id_curr
    GROUP BY dataset, a.sk_id_curr"""


APPLICANT_RATIO_FEATURES = f"""
WITH {APPLICANTS}
SELECT dataset, sk_id_curr,
       {ratio("amt_income_total", "amt_credit")} AS income_credit_ratio,
       {ratio("amt_income_total", "cnt_fam_members")} AS income_per_person,
       {ratio("amt_income_total", "amt_annuity")} AS income_annuity_ratio,
       {ratio("amt_credit", "amt_goods_price")} AS credit_goods_ratio,
       {ratio("amt_credit", "amt_income_total")} AS credit_income_ratio
FROM applicants"""

APPLICANT_AGE_FEATURES = f"""
WITH {APPLICANTS}
SELECT dataset, sk_id_curr, {AGE} AS age, {AGE_GROUP} AS age_group,
       IF(days_employed = 365243, 1, 0) AS days_employed_anomaly,
       -nullif(days_employed, 365243)::DOUBLE / 365.25 AS years_employed,
       IF(years_employed > 0, 1, 0) AS employed
FROM applicants"""

APPLICANT_FLAG_FEATURES = f"""
WITH {APPLICANTS}
SELECT dataset, sk_id_curr,
       coalesce(list_sum([*COLUMNS('flag_document')]), 0)::BIGINT AS document_count,
       IF(document_count > 0, 1, 0) AS has_documents,
       list_sum([0, flag_mobil, flag_emp_phone, flag_work_phone, flag_cont_mobile, flag_phone,
                 flag_email])::BIGINT AS contact_info_count,
       IF(contact_info_count > 0, 1, 0) AS has_contact_info,
       IF(flag_own_car = 'Y', 1, 0) AS owns_car, IF(flag_own_realty = 'Y', 1, 0) AS owns_property,
       IF(cnt_children > 0, 1, 0) AS has_children,
       cnt_fam_members::BIGINT - cnt_children AS adults_in_family
FROM applicants"""

BUREAU_FEATURES = f"""
WITH {APPLICANTS}
SELECT dataset, a.sk_id_curr, count(sk_id_bureau) AS bureau_loan_count,
       count(*) FILTER (credit_active = 'Active') AS bureau_active_count,
       count(*) FILTER (credit_active = 'Closed') AS bureau_closed_count,
       bureau_active_count / greatest(bureau_loan_count, 1) AS bureau_active_ratio,
       {_aggregates_sql("bureau_credit_sum", finite("amt_credit_sum"), "mean max min sum")},
       {_aggregates_sql("bureau_debt", finite("amt_credit_sum_debt"), "mean max sum")},
       coalesce(avg({ratio("amt_credit_sum_debt", "amt_credit_sum")}), 0)
           AS bureau_debt_credit_ratio_mean,
       coalesce(max(credit_day_overdue), 0) AS bureau_max_overdue_days,
       coalesce(avg(credit_day_overdue), 0) AS bureau_mean_overdue_days,
       count(*) FILTER (credit_day_overdue > 0) AS bureau_has_overdue_count,
       {_aggregates_sql("bureau_credit_days", "days_credit", "mean max min")},
       count(DISTINCT credit_type) AS bureau_credit_types_count,
       {_mode_sql("credit_type", "bureau", "No Bureau Data")} AS bureau_main_credit_type,
       count(DISTINCT credit_currency) AS bureau_currency_count
{_group_by_applicant_sql("bureau")}"""

PREVIOUS_APPLICATION_FEATURES = f"""
WITH {APPLICANTS}
SELECT dataset, a.sk_id_curr, count(sk_id_prev) AS prev_application_count,
       count(*) FILTER (name_contract_status = 'Approved') AS prev_approved_count,
       count(*) FILTER (name_contract_status = 'Refused') AS prev_refused_count,
       prev_approved_count / greatest(prev_application_count, 1) AS prev_approval_rate,
       {_aggregates_sql("prev_amt_credit", finite("amt_credit"), "mean max min sum")},
       {_aggregates_sql("prev_amt_application", finite("amt_application"), "mean max sum")},
       coalesce(avg({finite("amt_credit")} - {finite("amt_application")}), 0) AS prev_amt_diff_mean,
       coalesce(avg({ratio("amt_application", "amt_credit")}), 0) AS prev_app_credit_ratio_mean,
       {_aggregates_sql("prev_amt_annuity", finite("amt_annuity"), "mean max sum")},
       {_aggregates_sql("prev_days_decision", "days_decision", "mean max min")},
       count(DISTINCT name_contract_type) AS prev_contract_types_count,
       {_mode_sql("name_contract_type", "previous_application", "No Previous Apps")}
           AS prev_main_contract_type
{_group_by_applicant_sql("previous_application")}"""

PREVIOUS_STATUS_COUNTS = f"""
WITH {APPLICANTS},
counts AS (
    SELECT sk_id_curr, count(*) AS n,
           'prev_status_' || lower(regexp_replace(name_contract_status, '[^A-Za-z0-9]', '_', 'g'))
               || '_count' AS feature
    FROM previous_application WHERE name_contract_status IS NOT NULL GROUP BY ALL
),
wanted AS (
    SELECT dataset, sk_id_curr, unnest((SELECT list(DISTINCT feature) FROM counts)) AS feature
    FROM applicants
)
SELECT wanted.*, coalesce(n, 0) AS n_applications
FROM wanted LEFT JOIN counts USING (sk_id_curr, feature)"""

_DAYS_LATE = "IF(days_paid > days_due, days_paid::BIGINT - days_due, NULL)"

PAYMENT_MEASURES = f"""
       count(*) FILTER (days_paid > days_due) AS payment_late_count,
       {_aggregates_sql("payment_late_days", _DAYS_LATE, "mean max")},
       {_aggregates_sql("payment_amount", finite("amt_payment"), "mean sum")}"""

PAYMENT_FEATURES = f"""
WITH {APPLICANTS}
SELECT dataset, a.sk_id_curr, {PAYMENT_MEASURES}
{_group_by_applicant_sql("installments_payments")}"""

PAYMENT_DISCIPLINE = f"""
WITH payments AS (
    SELECT DISTINCT * REPLACE ({finite("amt_due")} AS amt_due, {finite("amt_payment")} AS amt_payment)
    FROM installments_payments WHERE instalment_no IS NOT NULL
),
instalments AS (
    SELECT sk_id_curr, sk_id_prev, instalment_no, max(days_paid) > max(days_due) AS late,
           max(amt_due) - coalesce(sum(amt_payment), 0) AS gap
    FROM payments GROUP BY ALL
),
runs AS (
    SELECT *, instalment_no
        - row_number() OVER (PARTITION BY sk_id_curr, sk_id_prev, late ORDER BY instalment_no) AS run
    FROM instalments
),
measured AS (
    SELECT *, count(*) OVER (PARTITION BY sk_id_curr, sk_id_prev, late, run) AS run_length FROM runs
)
SELECT sk_id_curr, count(*) AS n_instalments, count(*) FILTER (late) AS n_late,
       count(*) FILTER (gap > 0.005) AS n_short,
       coalesce(sum(gap) FILTER (gap > 0.005), 0) AS shortfall,
       coalesce(max(run_length) FILTER (late), 0) AS longest_late_run
FROM measured GROUP BY sk_id_curr"""

_CARD_NUMERIC_COLUMNS = (
    "months_balance amt_balance amt_credit_limit amt_drawings amt_payment days_past_due"
)

CARD_BALANCE_ROLLUP = f"""
SELECT sk_id_curr, {_standard_aggregates_sql(_CARD_NUMERIC_COLUMNS, zero_for="sum")},
       count(name_contract_status) AS name_contract_status_count,
       count(DISTINCT name_contract_status) AS name_contract_status_nunique
FROM credit_card_balance GROUP BY sk_id_curr"""

CARD_UTILISATION = """
WITH months AS (
    SELECT sk_id_curr, months_balance, sum(amt_balance) / sum(amt_credit_limit) AS utilisation
    FROM credit_card_balance
    WHERE months_balance IS NOT NULL AND isfinite(amt_balance) AND isfinite(amt_credit_limit)
      AND amt_credit_limit > 0
    GROUP BY ALL
)
SELECT sk_id_curr, count(*) AS n_months, avg(utilisation) AS utilisation_mean,
       max(utilisation) AS utilisation_max, max(months_balance) AS latest_month,
       arg_max(utilisation, months_balance) AS utilisation_latest
FROM months GROUP BY sk_id_curr"""

POS_CASH_ROLLUP = f"""
WITH {APPLICANTS}
SELECT dataset, a.sk_id_curr,
       {_standard_aggregates_sql("months_balance cnt_instalment cnt_instalment_left days_past_due", "pos_")},
       count(name_contract_status) AS pos_name_contract_status_count,
       count(DISTINCT name_contract_status) AS pos_name_contract_status_nunique
{_group_by_applicant_sql("pos_cash_balance")}"""

BUREAU_BALANCE_ROLLUP = f"""
WITH loans AS (
    SELECT sk_id_bureau, count(*) AS reports, count(*) FILTER (status = 'Overdue') AS overdue,
           count(DISTINCT status) AS statuses, min(months_balance) AS first_month
    FROM bureau_balance GROUP BY sk_id_bureau
)
SELECT sk_id_curr, count(*) AS n_loans,
       {_standard_aggregates_sql("reports overdue statuses first_month", zero_for="sum")}
FROM loans JOIN (SELECT DISTINCT sk_id_bureau, sk_id_curr FROM bureau) USING (sk_id_bureau)
GROUP BY sk_id_curr"""

_FEATURE_GROUP_QUERIES = (
    APPLICANT_RATIO_FEATURES,
    APPLICANT_AGE_FEATURES,
    APPLICANT_FLAG_FEATURES,
    BUREAU_FEATURES,
    PREVIOUS_APPLICATION_FEATURES,
)

_MATRIX = f"""
{APPLICANTS},
wide AS MATERIALIZED (
    SELECT * EXCLUDE (target) REPLACE (nullif(days_employed, 365243) AS days_employed)
    FROM applicants {repeat_sql("JOIN ({0}) USING (dataset, sk_id_curr)", _FEATURE_GROUP_QUERIES, " ")}
),
status_counts AS MATERIALIZED ({PREVIOUS_STATUS_COUNTS}),
described AS (
    SELECT * FROM (SELECT typeof(COLUMNS(* EXCLUDE (dataset, sk_id_curr))) FROM wide LIMIT 1)
    UNPIVOT (type FOR feature IN (COLUMNS(*)))
),
names AS (
    SELECT list_filter(json_keys(to_json(wide)), lambda name: name NOT IN ('dataset', 'sk_id_curr'))
           || (SELECT coalesce(list(DISTINCT feature ORDER BY feature), []) FROM status_counts) AS ordered
    FROM wide LIMIT 1
),
features AS (
    SELECT feature, position, coalesce(type = 'VARCHAR', false) AS is_text
    FROM (SELECT unnest(ordered) AS feature, generate_subscripts(ordered, 1) AS position FROM names)
    LEFT JOIN described USING (feature)
),
cells AS MATERIALIZED (
    SELECT dataset, sk_id_curr, feature, position, IF(is_text, cell, NULL) AS text,
           IF(is_text, NULL, {finite("try_cast(cell AS DOUBLE)")}) AS number
    FROM (
        FROM (SELECT dataset, sk_id_curr, COLUMNS(* EXCLUDE (dataset, sk_id_curr))::VARCHAR FROM wide)
        UNPIVOT INCLUDE NULLS (cell FOR feature IN (COLUMNS(* EXCLUDE (dataset, sk_id_curr))))
        UNION ALL SELECT dataset, sk_id_curr, feature, n_applications::VARCHAR FROM status_counts
    ) JOIN features USING (feature)
),
usable AS (
    SELECT feature, median(number) AS median, count(DISTINCT text) AS n_levels
    FROM cells WHERE dataset = 'train' GROUP BY feature
    HAVING 5 * (count(text) + count(number)) >= count(*)
       AND count(DISTINCT text) + count(DISTINCT number + 0) > 1
),
levels AS (
    SELECT feature, text, row_number() OVER (PARTITION BY feature ORDER BY text) - 1 AS code,
           count(*) AS n
    FROM cells WHERE dataset = 'train' AND text IS NOT NULL GROUP BY feature, text
),
modes AS (SELECT feature, first(code ORDER BY n DESC, code) AS mode FROM levels GROUP BY feature),
encoded AS MATERIALIZED (
    SELECT dataset, sk_id_curr, feature, position,
           coalesce(number, median, code, IF(text IS NULL, mode, n_levels)) AS value
    FROM cells JOIN usable USING (feature)
    LEFT JOIN levels USING (feature, text) LEFT JOIN modes USING (feature)
),
redundant AS (
    SELECT later.position FROM encoded later JOIN encoded earlier USING (dataset, sk_id_curr)
    WHERE dataset = 'train' AND earlier.position < later.position
    GROUP BY later.position, earlier.position HAVING abs(corr(later.value, earlier.value)) > 0.9
),
matrix AS (FROM encoded ANTI JOIN redundant USING (position))"""

BUILD_MODEL_MATRIX = f"""
WITH {_MATRIX}
SELECT dataset, sk_id_curr, feature, dense_rank() OVER (ORDER BY position)::INTEGER AS feature_no,
       value AS feature_value
FROM matrix"""

FEATURE_BUILD_SUMMARY = f"""
WITH {_MATRIX},
raw AS (SELECT count(*) - 2 AS n FROM (DESCRIBE application_train)),
stages(stage, stage_no, n) AS (
    SELECT 'raw', 1, n FROM raw
    UNION ALL SELECT 'application', 2, n + 18 FROM raw
    UNION ALL SELECT 'bureau', 3, n + 18 + 21 FROM raw
    UNION ALL SELECT 'previous', 4, count(*) FROM features
    UNION ALL SELECT 'pruned', 5, count(*) FROM usable
    UNION ALL SELECT 'final', 6, count(DISTINCT feature) FROM matrix
)
SELECT stage, stage_no, (SELECT count(*) FROM application_train) AS train_rows,
       (SELECT count(*) FROM application_test) AS test_rows, (n + 2)::INTEGER AS train_columns,
       (n + 1)::INTEGER AS test_columns, n::INTEGER AS n_features,
       (n - lag(n) OVER (ORDER BY stage_no))::INTEGER AS features_added
FROM stages"""
