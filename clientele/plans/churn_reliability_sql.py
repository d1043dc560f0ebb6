"""DuckDB reference queries for the exact results of :mod:`clientele.plans.churn_reliability`.

The queries assume default job parameters.
"""

from clientele.plans.churn_data_sql import CUSTOMERS_WITH_SPLIT, FEATURE_MATRIX
from clientele.schemas import CUSTOMERS_SCHEMA, STRING

CALIBRATION_SPLIT = f"""
    SELECT customer_id,
           if(split = 'train' AND md5('42:' || customer_id) < '66666666', 'calibration', split)
           AS split, label
    FROM ({FEATURE_MATRIX}) WHERE features IS NOT NULL"""

_TEXT_BINS = "SELECT split, '{name}' AS column_name, {name} AS bin FROM compared"
_NUMERIC_BINS = """
    SELECT split, '{name}' AS column_name,
           if(isfinite({name}::DOUBLE),
              len([k FOR k IN range(1, 10) IF sample[(len(sample) * k + 9) // 10] < {name}]),
              NULL)::VARCHAR AS bin
    FROM compared, (SELECT list({name} ORDER BY {name}) AS sample FROM compared
                    WHERE split = 'train' AND isfinite({name}::DOUBLE))"""
_BINS = " UNION ALL ".join(
    (_TEXT_BINS if field.dataType == STRING else _NUMERIC_BINS).format(name=field.name)
    for field in CUSTOMERS_SCHEMA[2:]
)

FEATURE_DRIFT = f"""
    WITH compared AS (SELECT * FROM {CUSTOMERS_WITH_SPLIT} WHERE split <> 'test'),
    counts AS (
        SELECT column_name, bin, count(*) FILTER (split = 'train') AS train_rows,
               count(*) FILTER (split = 'unlabelled') AS scoring_rows
        FROM ({_BINS}) GROUP BY column_name, bin),
    shares AS (
        SELECT *, sum(train_rows) OVER own AS trained, sum(scoring_rows) OVER own AS scored,
               greatest(train_rows / trained, 0.0001) AS a,
               greatest(scoring_rows / scored, 0.0001) AS b
        FROM counts WINDOW own AS (PARTITION BY column_name))
    SELECT column_name, bin, train_rows, scoring_rows,
           sum(if(trained * scored > 0, (a - b) * ln(a / b), NULL))
           OVER (PARTITION BY column_name) AS psi, psi > 0.1 AS drifted
    FROM shares"""
