"""Independent DuckDB SQL implementation of the drift monitor over the input tables, used to test the Spark results."""

from gatewind.ml.drift import NUMERIC_INPUTS, TEXT_INPUTS
from gatewind.models import duckdb_sql as models

_SPLIT_TIME_SQL = (
    "(SELECT date_trunc('day', max(loaded_at)) - INTERVAL 7 DAY FROM bronze_flights)"
)


def _drift_sql(name: str) -> str:
    distance = "max(abs(gap_so_far))" if name in NUMERIC_INPUTS else "sum(abs(gap)) / 2"
    return f"""
    SELECT cutoff_date, '{name}' AS feature_name, sum(old)::BIGINT AS baseline_rows,
           sum(if(seen IS NULL, old, 0))::BIGINT AS baseline_nulls, sum(new)::BIGINT AS day_rows,
           sum(if(seen IS NULL, new, 0))::BIGINT AS day_nulls, {distance} AS distance
    FROM (
        SELECT *, sum(gap) OVER (PARTITION BY cutoff_date ORDER BY seen) AS gap_so_far
        FROM (
            SELECT *, if(seen IS NULL, NULL,
                         new / nullif(sum(if(seen IS NULL, 0, new)) OVER (PARTITION BY cutoff_date), 0)
                         - old / nullif(sum(if(seen IS NULL, 0, old)) OVER (PARTITION BY cutoff_date), 0)) AS gap
            FROM (
                SELECT cutoff_date, {name} AS seen, count(*) FILTER (is_old) AS old, count(*) FILTER (NOT is_old) AS new
                FROM compared
                GROUP BY ALL)))
    GROUP BY cutoff_date"""


MODEL_INPUT_DRIFT = f"""
    WITH gold AS MATERIALIZED {models.filter_keyed(models.TRAINING_ROWS)},
    later AS (SELECT cutoff_ts_utc::DATE AS cutoff_date, *, false AS is_old FROM gold WHERE cutoff_ts_utc >= {_SPLIT_TIME_SQL}),
    compared AS MATERIALIZED (
        FROM later
        UNION ALL
        SELECT *, true FROM (SELECT DISTINCT cutoff_date FROM later), gold
        WHERE sched_dep_ts_utc + INTERVAL 6 HOUR <= {_SPLIT_TIME_SQL})
    {" UNION ALL ".join(map(_drift_sql, NUMERIC_INPUTS + TEXT_INPUTS))}"""
