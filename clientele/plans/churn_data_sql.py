"""DuckDB reference queries for :mod:`clientele.plans.churn_data` with default parameters."""

from clientele.schemas import CUSTOMERS_SCHEMA, DOUBLE, STRING

_TEXT_COLUMNS = [field.name for field in CUSTOMERS_SCHEMA if field.dataType == STRING]
_FLOAT_COLUMNS = [field.name for field in CUSTOMERS_SCHEMA if field.dataType == DOUBLE]
_NUMERIC_COLUMNS = [
    name for name in CUSTOMERS_SCHEMA.names[2:] if name not in _TEXT_COLUMNS
]


def _render_per_column(
    columns: list[str], template: str, separator: str = " UNION ALL "
) -> str:
    return separator.join(
        template.format(name=name, no=i) for i, name in enumerate(columns)
    )


_NAN_TO_NULL_EXPRS = _render_per_column(
    _FLOAT_COLUMNS, "if(isnan({name}), NULL, {name}) AS {name}", ", "
)
_MERGED_CATEGORY_EXPRS = _render_per_column(
    _TEXT_COLUMNS,
    "CASE {name} WHEN 'Mobile Phone' THEN 'Mobile' WHEN 'Credit Card' THEN 'CC' ELSE {name} END"
    " AS {name}",
    ", ",
)
_RAW_CUSTOMERS = f"(SELECT * REPLACE ({_NAN_TO_NULL_EXPRS}) FROM churn_customers)"

MERGED_CUSTOMERS = f"SELECT * REPLACE ({_MERGED_CATEGORY_EXPRS}) FROM {_RAW_CUSTOMERS}"

CUSTOMERS_WITH_SPLIT = f"""(
    SELECT *, CASE WHEN (churn IN (0, 1)) IS NOT TRUE THEN 'unlabelled'
                   WHEN md5('42:' || customer_id) < '33333333' THEN 'test' ELSE 'train' END AS split
    FROM ({MERGED_CUSTOMERS}))"""

HOLDOUT_SPLIT = f"""
    SELECT customer_id, churn, split FROM {CUSTOMERS_WITH_SPLIT} WHERE split <> 'unlabelled'"""

HOLDOUT_OVERLAP = f"""
    SELECT churn, count(*) FILTER (split = 'test') AS test_rows,
           count(*) FILTER (split = 'test' AND has_twin) AS seen_in_training,
           seen_in_training / nullif(test_rows, 0) AS share
    FROM (SELECT *, bool_or(split = 'train') OVER (PARTITION BY {", ".join(CUSTOMERS_SCHEMA.names[1:])})
          AS has_twin FROM {CUSTOMERS_WITH_SPLIT} WHERE split <> 'unlabelled')
    GROUP BY churn"""

PREVIEW = f"SELECT * FROM {_RAW_CUSTOMERS} ORDER BY customer_id LIMIT 5"

COLUMN_PROFILE = f"WITH raw AS {_RAW_CUSTOMERS} " + _render_per_column(
    CUSTOMERS_SCHEMA.names[1:],
    """SELECT '{name}' AS column_name,
              if(typeof(min({name})) = 'VARCHAR', 'categorical', 'numeric') AS column_role,
              count(*) AS n_rows, count(*) - count({name}) AS n_missing,
              count(DISTINCT {name}) AS n_distinct FROM raw""",
)

CATEGORICAL_LEVELS = _render_per_column(
    _TEXT_COLUMNS,
    """SELECT '{name}' AS column_name, {name} AS level, count(*) AS n_rows,
              count(*) / sum(count(*)) OVER () AS share FROM churn_customers GROUP BY {name}""",
)

DUPLICATE_GROUPS = f"""
    SELECT min(customer_id) AS first_customer_id, max(customer_id) AS last_customer_id,
           count(*) AS n_rows, churn
    FROM {_RAW_CUSTOMERS} GROUP BY {", ".join(CUSTOMERS_SCHEMA.names[1:])} HAVING count(*) > 1"""

_LEVEL_COUNTS = _render_per_column(
    _TEXT_COLUMNS,
    """SELECT {no} AS place, '{name}' AS column_name, {name} AS level,
              count(*) FILTER (split = 'train') AS train_rows,
              count(*) FILTER (split <> 'train') AS other_rows FROM customers GROUP BY {name}""",
)
ONE_HOT_LEVELS = f"""
    WITH customers AS {CUSTOMERS_WITH_SPLIT}
    SELECT column_name, level,
           if(train_rows > 0, row_number() OVER (
               PARTITION BY train_rows > 0 ORDER BY place, level NULLS LAST) - 1, NULL)::INT
           AS feature_no, train_rows, other_rows
    FROM ({_LEVEL_COUNTS})"""

_TRAIN_CUSTOMERS = f"(SELECT * FROM {CUSTOMERS_WITH_SPLIT} WHERE split = 'train')"
NUMERIC_SCALING = f"WITH train AS {_TRAIN_CUSTOMERS} " + _render_per_column(
    _NUMERIC_COLUMNS,
    """SELECT '{name}' AS column_name, count(*) AS train_rows, count(*) - count(x) AS n_filled,
              avg(x) AS mean, if(min(x) = max(x), 0, stddev_pop(filled)) AS deviation,
              if(deviation = 0, 1, deviation) AS divisor
       FROM (SELECT x, coalesce(x, avg(x) OVER ()) AS filled
             FROM (SELECT if(isfinite({name}::DOUBLE), {name}::DOUBLE, NULL) AS x FROM train))""",
)

_INDICATORS = _render_per_column(
    _TEXT_COLUMNS,
    """(SELECT list((level IS NOT DISTINCT FROM c.{name})::DOUBLE ORDER BY feature_no)
        FROM levels WHERE column_name = '{name}' AND feature_no IS NOT NULL)""",
    ", ",
)
_STANDARDISED = _render_per_column(
    _NUMERIC_COLUMNS,
    """(SELECT coalesce(if(isfinite(c.{name}::DOUBLE), (c.{name} - mean) / divisor, 0), 0)
        FROM scales WHERE column_name = '{name}')""",
    ", ",
)
FEATURE_MATRIX = f"""
    WITH levels AS ({ONE_HOT_LEVELS}), scales AS ({NUMERIC_SCALING})
    SELECT customer_id, split, if(split = 'unlabelled', NULL, churn) AS label,
           if(list_sum(indicators) = {len(_TEXT_COLUMNS)}, indicators || numbers, NULL) AS features
    FROM (SELECT *, list_concat({_INDICATORS}) AS indicators, [{_STANDARDISED}] AS numbers
          FROM {CUSTOMERS_WITH_SPLIT} c)"""
