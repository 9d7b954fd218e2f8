"""DuckDB statements of the results of :mod:`riskloom.queries.profiles`."""

from riskloom.lending import HISTORY_TABLES, LENDING_TABLES, SOURCE_TABLES
from riskloom.queries.shared_sql import IS_FEATURE, cells_of, repeat_sql

NULL_MARKERS = "('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')"

_FIELD_PATTERN = '("([^"]|"")*"|[^",][^,]*|),'
_IS_INTEGER = "regexp_full_match({0}, '[+-]?[0-9]+')"
_IS_NUMBER = (
    r"regexp_full_match({0}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')"
    " AND isfinite(try_cast({0} AS DOUBLE))"
)
_LINES = f"""
lines AS (
    SELECT file_name, line_no, line_text,
           regexp_full_match(line_text || ',', '({_FIELD_PATTERN})+') AS well_formed,
           [IF(f[1] = '"', replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(line_text || ',', '{_FIELD_PATTERN}', 1)] AS raw,
           [IF(f IN {NULL_MARKERS}, NULL, f) FOR f IN raw] AS f
    FROM application_csv
)"""


def _parse_field_sql(position: int, type_name: str) -> str:
    field = f"f[{position}]"
    is_valid_expr = (_IS_NUMBER if type_name == "DOUBLE" else _IS_INTEGER).format(field)
    return f"IF({is_valid_expr}, try_cast({field} AS {type_name}), NULL)"


INGEST_APPLICATION_CSV = f"""
WITH {_LINES},
typed AS (
    SELECT *, struct_pack(
        sk_id_curr := {_parse_field_sql(1, "BIGINT")}, name_contract_type := f[2], code_gender := f[3],
        flag_own_car := f[4], cnt_children := {_parse_field_sql(5, "INTEGER")},
        amt_income_total := {_parse_field_sql(6, "DOUBLE")}, amt_credit := {_parse_field_sql(7, "DOUBLE")},
        amt_annuity := {_parse_field_sql(8, "DOUBLE")}, days_birth := {_parse_field_sql(9, "INTEGER")},
        days_employed := {_parse_field_sql(10, "INTEGER")}, employer_name := f[11], occupation_type := f[12]
    ) AS r
    FROM lines WHERE line_no > 1 AND line_text != ''
),
judged AS (
    SELECT *,
           CASE WHEN NOT well_formed OR len(f) > 12 THEN 'bad_shape'
                WHEN list_count([f[1]] || f[5:10]) > list_count([
                    r.sk_id_curr, r.cnt_children, r.amt_income_total, r.amt_credit, r.amt_annuity,
                    r.days_birth, r.days_employed]) THEN 'bad_number'
                WHEN f[1] IS NULL THEN 'no_id'
                ELSE 'ok' END AS outcome
    FROM typed
)
SELECT file_name, line_no, outcome, unnest(IF(outcome = 'ok', r, NULL)) FROM judged"""

INFER_CSV_SCHEMA = f"""
WITH {_LINES},
header AS (
    SELECT file_name, len(raw) AS width, generate_subscripts(raw, 1) AS column_no,
           unnest(raw) AS column_name
    FROM lines WHERE line_no = 1
),
found AS (
    SELECT h.*, l.line_no, l.f[h.column_no] AS field
    FROM header h LEFT JOIN lines l
      ON l.file_name = h.file_name AND l.line_no > 1 AND l.line_text != '' AND l.well_formed
     AND len(l.f) <= h.width
)
SELECT file_name, column_no::INTEGER AS column_no, column_name,
       CASE WHEN count(line_no) > 0 AND count(line_no) = count(try_cast(field AS BIGINT))
                 FILTER ({_IS_INTEGER.format("field")}) THEN 'bigint'
            WHEN count(field) = count(*) FILTER ({_IS_NUMBER.format("field")}) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(field) AS n_present, count(line_no) - count(field) AS n_missing
FROM found GROUP BY file_name, column_no, column_name"""

TABLE_OVERVIEW = f"""
WITH {cells_of(SOURCE_TABLES)}
SELECT table_name, max(row_no) AS n_rows, max(position)::INTEGER AS n_columns,
       (count(DISTINCT column_name) FILTER (kind = 'integer'))::INTEGER AS n_integer,
       (count(DISTINCT column_name) FILTER (kind = 'floating'))::INTEGER AS n_floating,
       (count(DISTINCT column_name) FILTER (kind = 'string'))::INTEGER AS n_string,
       count(*) FILTER (is_missing) AS missing_cells, 100 * missing_cells / count(*) AS missing_pct
FROM cells GROUP BY table_name"""

MISSING_PROFILE = f"""
WITH {cells_of(SOURCE_TABLES)},
gaps AS (
    SELECT table_name, column_name, count(*) FILTER (is_missing) AS missing_count,
           100 * missing_count / count(*) AS missing_pct
    FROM cells GROUP BY table_name, column_name
)
SELECT table_name, column_name,
       row_number() OVER (PARTITION BY table_name ORDER BY missing_count DESC, column_name)::INTEGER
           AS place,
       missing_count, missing_pct
FROM gaps WHERE missing_count > 0 QUALIFY place <= 20"""

COLUMN_ROLES = f"""
WITH {cells_of(SOURCE_TABLES)}
SELECT table_name, column_name, count(DISTINCT text) + count(DISTINCT number + 0) AS n_distinct,
       IF(kind = 'string', 'categorical', 'numeric') AS role_by_type,
       IF(kind = 'integer' AND n_distinct < 20, 'categorical', role_by_type) AS role_by_count
FROM cells WHERE {IS_FEATURE} GROUP BY table_name, column_name, kind"""

DESCRIBE_NUMERIC = f"""
WITH {cells_of(LENDING_TABLES)}
SELECT table_name, column_name, count(number) AS n_values, avg(number) AS mean_value,
       stddev_samp(number) AS std_value, min(number) AS min_value,
       quantile_cont(number, 0.25) AS q1, quantile_cont(number, 0.5) AS q2,
       quantile_cont(number, 0.75) AS q3, max(number) AS max_value
FROM cells WHERE {IS_FEATURE} AND kind != 'string' GROUP BY table_name, column_name"""

NARROW_STORAGE_TYPES = f"""
WITH {cells_of(LENDING_TABLES)}
SELECT table_name, column_name, min(number) AS min_value, max(number) AS max_value,
       CASE WHEN kind = 'floating' THEN
                IF(max(abs(number)) <= 3.4028234663852886e38 AND NOT bool_or(isinf(cell::DOUBLE)),
                   'float', 'double')
            WHEN min_value >= -128 AND max_value <= 127 THEN 'tinyint'
            WHEN min_value >= -32768 AND max_value <= 32767 THEN 'smallint'
            WHEN min_value >= -2147483648 AND max_value <= 2147483647 THEN 'int'
            ELSE 'bigint' END AS narrow_type
FROM cells WHERE kind != 'string' GROUP BY table_name, column_name, kind"""

KEY_CARDINALITY = f"""
WITH {cells_of(HISTORY_TABLES)},
keys AS (
    SELECT table_name, column_name AS key_column, try_cast(cell AS BIGINT) AS key, count(*) AS n
    FROM cells WHERE starts_with(column_name, 'sk_id_') GROUP BY ALL
)
SELECT table_name, key_column, sum(n)::BIGINT AS n_rows, count(*) AS n_distinct,
       count(*) FILTER (n > 1) AS n_repeated_keys, first(key ORDER BY n DESC, key) AS heaviest_key,
       max(n) AS heaviest_rows
FROM keys GROUP BY table_name, key_column"""


def _key_coverage_sql(key: str, parent_table: str, *child_tables: str) -> str:
    coverage_template = f"""
        SELECT '{{0}}' AS table_name, '{key}' AS key_column, count(c.{key}) AS n_rows,
               count(*) FILTER (p.{key} IS NULL) AS n_orphan_rows,
               count(DISTINCT c.{key}) FILTER (p.{key} IS NULL) AS n_orphan_keys,
               count(DISTINCT p.{key}) AS n_parent_keys,
               count(*) FILTER (c.{key} IS NULL) AS n_parents_without_rows
        FROM {{0}} c FULL JOIN (SELECT DISTINCT {key} FROM {parent_table}) p ON c.{key} = p.{key}"""
    return repeat_sql(coverage_template, child_tables, " UNION ALL ")


_PREVIOUS_LOAN_CHILD_TABLES = (
    "installments_payments",
    "pos_cash_balance",
    "credit_card_balance",
)
_ALL_APPLICANTS = "(FROM application_train UNION ALL BY NAME FROM application_test)"

HISTORY_COVERAGE = f"""
{_key_coverage_sql("sk_id_curr", _ALL_APPLICANTS, "bureau", "previous_application", *_PREVIOUS_LOAN_CHILD_TABLES)}
UNION ALL {_key_coverage_sql("sk_id_prev", "previous_application", *_PREVIOUS_LOAN_CHILD_TABLES)}
UNION ALL {_key_coverage_sql("sk_id_bureau", "bureau", "bureau_balance")}"""
