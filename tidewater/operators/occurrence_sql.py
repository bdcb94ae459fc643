"""Reference SQL for analyses of the occurrence landing data, in DuckDB's dialect.

Each constant states what the job of the same name returns, over views named
``occurrence`` and ``target_column``; the per-column statements are generated
from the occurrence schema by one rule each. They check the Spark plans on
small data and are not used to compute anything at scale.
"""

from __future__ import annotations

from pyspark.sql import types as T

from tidewater.schema import OCCURRENCE_SCHEMA


def _q(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _nan(x: str) -> str:
    """NaN test through the text form, which holds for every NaN bit pattern in Parquet."""
    return f"(lower(CAST({x} AS VARCHAR)) IN ('nan', '-nan'))"


def _missing(field: T.StructField) -> str:
    name = _q(field.name)
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return f"({name} IS NULL OR {_nan(name)})"
    return f"({name} IS NULL)"


_PRESENT = (f'"decimalLatitude" IS NOT NULL AND NOT {_nan(_q("decimalLatitude"))} '
            f'AND "decimalLongitude" IS NOT NULL AND NOT {_nan(_q("decimalLongitude"))}')

DROP_MISSING_COORDINATES_SQL = f"SELECT * FROM occurrence WHERE {_PRESENT}"

SOURCE_MANIFEST_SQL = """
SELECT source_file, count(*) AS rows, min(landed_at) AS landed_at, max(file_row) AS max_file_row
FROM occurrence GROUP BY source_file
"""

DROPPED_ROWS_BY_DATASET_SQL = f"""
SELECT dataset_id, count(*) AS rows,
       count(*) FILTER (WHERE NOT ({_PRESENT})) AS rows_dropped,
       count(*) FILTER (WHERE NOT ({_PRESENT})) / count(*) AS dropped_share
FROM occurrence GROUP BY dataset_id
"""

# batches (source_file, floor(file_row / 10000)) numbered in landing order
_BATCHES = """
WITH b AS (SELECT source_file, CAST(floor(file_row / 10000) AS BIGINT) AS file_batch,
                  min(min(landed_at)) OVER (PARTITION BY source_file) AS file_landed,
                  count(*) AS rows, min(file_row) AS first_row, max(file_row) AS last_row,
                  count(*) FILTER (WHERE {present}) AS kept
           FROM occurrence GROUP BY source_file, file_batch),
n AS (SELECT *, row_number() OVER (ORDER BY file_landed, source_file, file_batch) - 1
                  AS batch_id FROM b)
""".replace("{present}", _PRESENT)

ASSIGN_BATCHES_SQL = _BATCHES + """
SELECT batch_id, source_file, file_batch, rows, first_row, last_row FROM n
"""

EMPTY_BATCHES_SQL = _BATCHES + """
SELECT batch_id, source_file, file_batch, rows FROM n WHERE kept = 0
"""

# occurrence_clean declares id non-nullable; the coordinates are never NULL after the filter
BATCH_ROW_ACCOUNTING_SQL = _BATCHES.replace(
    "count(*) FILTER (WHERE " + _PRESENT + ") AS kept",
    "count(*) FILTER (WHERE " + _PRESENT + ") AS kept, "
    "count(*) FILTER (WHERE " + _PRESENT + " AND nullif(replace(id, chr(0), ''), '') IS NULL)"
    " AS bad") + """
SELECT batch_id, rows AS rows_read, rows - kept AS rows_dropped,
       CASE WHEN kept > 0 AND bad = 0 THEN kept ELSE 0 END AS rows_loaded,
       CASE WHEN kept > 0 AND bad > 0 THEN kept ELSE 0 END AS rows_quarantined,
       CASE WHEN kept = 0 THEN 'empty' WHEN bad > 0 THEN 'failed' ELSE 'loaded' END AS status
FROM n
"""

TARGET_COLUMNS_SQL = """
SELECT DISTINCT ordinal_position, column_name, data_type, is_nullable
FROM target_column WHERE table_name = 'occurrence_clean'
"""

CHECK_REQUIRED_COLUMNS_SQL = """
WITH t AS (SELECT DISTINCT table_name, ordinal_position, column_name FROM target_column),
d AS (SELECT tn.table_name, c.column_name
      FROM (SELECT DISTINCT table_name FROM target_column) tn,
           (SELECT column_name FROM information_schema.columns
            WHERE table_name = 'occurrence') c)
SELECT coalesce(t.table_name, d.table_name) AS table_name,
       coalesce(t.column_name, d.column_name) AS column_name,
       t.ordinal_position AS position,
       CASE WHEN t.column_name IS NOT NULL AND d.column_name IS NOT NULL THEN 'matched'
            WHEN t.column_name IS NOT NULL THEN 'missing' ELSE 'extra' END AS status
FROM t FULL OUTER JOIN d ON t.table_name = d.table_name AND t.column_name = d.column_name
"""

UPSERT_OCCURRENCES_BY_ID_SQL = """
SELECT * FROM occurrence
QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified DESC NULLS LAST,
                           landed_at DESC, source_file DESC, file_row DESC) = 1
"""

DEDUPE_REDELIVERED_ROWS_SQL = "SELECT DISTINCT * FROM occurrence"


def _profile_rows(keys: str = "", where: str = "") -> str:
    parts = []
    for field in OCCURRENCE_SCHEMA.fields:
        if keys and field.name == keys:
            continue
        key_sql = f"{_q(keys)}, " if keys else ""
        parts.append(
            f"SELECT {key_sql}'{field.name}' AS column_name, count(*) AS row_count, "
            f"count(*) FILTER (WHERE {_missing(field)}) AS missing_count, "
            f"count(*) FILTER (WHERE {_missing(field)}) / NULLIF(count(*), 0) AS missing_ratio "
            f"FROM occurrence {where}" + (f" GROUP BY {_q(keys)}" if keys else ""))
    return "\nUNION ALL ".join(parts)


NULL_PROFILE_SQL = _profile_rows()

NULL_PROFILE_BY_DATASET_SQL = _profile_rows("dataset_id")

COLUMN_RETENTION_REPORT_SQL = f"""
WITH p AS ({NULL_PROFILE_SQL}),
g AS (SELECT missing_ratio IS NULL OR missing_ratio <= 0.95 AS retained, column_name FROM p),
r AS (SELECT * FROM (VALUES (true), (false)) v(retained))
SELECT r.retained, count(g.column_name) AS column_count,
       coalesce(list(g.column_name ORDER BY g.column_name)
                  FILTER (WHERE g.column_name IS NOT NULL), []) AS columns
FROM r LEFT JOIN g USING (retained) GROUP BY r.retained
"""


def _rewrite_strings(expression: str) -> str:
    columns = []
    for field in OCCURRENCE_SCHEMA.fields:
        name = _q(field.name)
        if isinstance(field.dataType, T.StringType):
            columns.append(expression.format(c=name) + f" AS {name}")
        else:
            columns.append(name)
    return "SELECT " + ", ".join(columns) + " FROM occurrence"


FLATTEN_NEWLINES_SQL = _rewrite_strings("replace(replace({c}, chr(10), ' '), chr(13), ' ')")

STRIP_NUL_SQL = _rewrite_strings("replace({c}, chr(0), '')")


def _rewrite_loader_form() -> str:
    columns = []
    for field in OCCURRENCE_SCHEMA.fields:
        name = _q(field.name)
        if isinstance(field.dataType, T.StringType):
            columns.append(f"nullif({name}, '') AS {name}")
        elif isinstance(field.dataType, T.DoubleType):
            columns.append(f"CASE WHEN {_nan(name)} THEN NULL ELSE {name} END AS {name}")
        else:
            columns.append(name)
    return "SELECT " + ", ".join(columns) + " FROM occurrence"


EMPTY_TO_NULL_SQL = _rewrite_loader_form()

NAN_TO_NULL_SQL = "SELECT " + ", ".join(
    f"CASE WHEN {_nan(_q(f.name))} THEN NULL ELSE {_q(f.name)} END AS {_q(f.name)}"
    if isinstance(f.dataType, T.DoubleType) else _q(f.name)
    for f in OCCURRENCE_SCHEMA.fields) + " FROM occurrence"

# A cell is named by its south-west corner; whole-number taxon ids count, others are missing.
TAXON_RICHNESS_GRID_SQL = """
WITH latest AS (
  SELECT * FROM occurrence
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified DESC NULLS LAST, landed_at DESC,
                             source_file DESC, file_row DESC) = 1)
SELECT CAST(least(floor(decimalLatitude), 89) AS INTEGER) AS cell_latitude,
       CAST(CASE WHEN decimalLongitude = 180 THEN -180 ELSE floor(decimalLongitude) END AS INTEGER)
         AS cell_longitude,
       count(*) AS records,
       count(DISTINCT CASE WHEN aphiaid = floor(aphiaid) THEN aphiaid END) AS taxa
FROM latest
WHERE decimalLatitude BETWEEN -90 AND 90 AND decimalLongitude BETWEEN -180 AND 180
  AND absence IS DISTINCT FROM true
GROUP BY ALL
"""
