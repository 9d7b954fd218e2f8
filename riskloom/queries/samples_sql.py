"""DuckDB statements of those results of :mod:`riskloom.queries.samples` that no draw affects."""

CLASS_WEIGHTS = """
SELECT sk_id_curr, target,
       count(*) OVER () / (2 * count(*) OVER (PARTITION BY target)) AS balanced_weight,
       IF(target = 1, sum(1 - target) OVER () / sum(target) OVER (), 1) AS positive_weight
FROM application_train"""

SPLIT_CLASS_BALANCE = """
WITH classes AS (
    SELECT target, count(*) AS n, round(count(*) / 5)::BIGINT AS held_out
    FROM application_train GROUP BY target
),
sets AS (
    SELECT unnest(['train', 'validation', 'both']) AS split, target,
           unnest([n - held_out, held_out, n]) AS n_applicants
    FROM classes
)
SELECT *, 100 * n_applicants / sum(n_applicants) OVER (PARTITION BY split) AS pct
FROM sets WHERE n_applicants > 0"""
