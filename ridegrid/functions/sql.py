"""SQL-callable helpers, registered as temporary SQL functions.

``deserialize(text)`` decodes a pickup message into a struct
``(dt, lat, lon, base, rdt)`` with the same rules as the DataFrame decoder
(NULL fields for invalid parts; pair it with ``message_fault(text)`` to skip
or flag invalid messages).  SQL functions are expanded by the analyser, so
they run as built-in expressions, on batches and streams alike.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DECIMAL = r"^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)\\z"
TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\\z"


def _coordinate(i: int) -> str:
    f = f"get(split(text, ',', -1), {i})"
    return f"CASE WHEN {f} = 'NaN' THEN double('NaN') WHEN {f} RLIKE '{DECIMAL}' THEN CAST({f} AS DOUBLE) END"


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``deserialize`` and ``message_fault`` for this session."""
    t0 = "get(split(text, ',', -1), 0)"
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION deserialize(text STRING)
        RETURNS STRUCT<dt: TIMESTAMP, lat: DOUBLE, lon: DOUBLE, base: STRING, rdt: STRING>
        RETURN named_struct(
          'dt', CASE WHEN {t0} RLIKE '{TIME}' THEN try_to_timestamp({t0}, 'yyyy-MM-dd HH:mm:ss') END,
          'lat', {_coordinate(1)},
          'lon', {_coordinate(2)},
          'base', get(split(text, ',', -1), 3),
          'rdt', get(split(text, ',', -1), 4))""")
    f1, f2 = "get(split(text, ',', -1), 1)", "get(split(text, ',', -1), 2)"
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION message_fault(text STRING)
        RETURNS STRING
        RETURN CASE WHEN size(split(text, ',', -1)) < 5 THEN 'fields'
                    WHEN get(split(text, ',', -1), 4) = '' THEN 'rdt'
                    WHEN NOT coalesce({f1} = 'NaN' OR {f1} RLIKE '{DECIMAL}', false) THEN 'lat'
                    WHEN NOT coalesce({f2} = 'NaN' OR {f2} RLIKE '{DECIMAL}', false) THEN 'lon' END""")


def register(df, name: str):
    """Name a DataFrame so SQL can query it; returns the DataFrame."""
    df.createOrReplaceTempView(name)
    return df
