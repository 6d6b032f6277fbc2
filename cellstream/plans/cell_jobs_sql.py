"""DuckDB SQL stating what the cell-table jobs return, written as plain set logic.

Each statement resolves the change log directly from its definition (a put
is hidden when any covering delete has a version at least its own), so it
checks the aggregate-based resolution of the jobs independently.
"""

# Current family definitions, replayed from the family change history.
_DECLARED = """
created AS (
  SELECT table_name, max(changed_at) AS created_at FROM family_changes
  WHERE action = 'create' GROUP BY table_name),
latest AS (
  SELECT * FROM family_changes
  QUALIFY row_number() OVER (PARTITION BY table_name, family ORDER BY changed_at DESC) = 1),
declared AS (
  SELECT l.table_name, l.family, l.max_versions, l.compression
  FROM latest l JOIN created c USING (table_name)
  WHERE l.action <> 'drop' AND l.changed_at >= c.created_at)"""


def _resolved(table: str, where: str = "TRUE") -> str:
    """CTEs ch (declared changes, one per seq), vis (visible puts) and newest (one per cell)."""
    return f"""
ch AS (
  SELECT DISTINCT c.row_key, c.family, c.qualifier, c.version, c.value, c.op, c.seq, d.max_versions
  FROM {table} c JOIN declared d ON d.table_name = '{table}' AND d.family = c.family
  WHERE {where}),
vis AS (
  SELECT p.* FROM ch p
  WHERE p.op = 'put' AND p.qualifier IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM ch x WHERE x.op = 'delete' AND x.row_key = p.row_key AND x.family = p.family
      AND (x.qualifier IS NULL OR x.qualifier = p.qualifier) AND x.version >= p.version)),
newest AS (
  SELECT * FROM vis
  QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC, seq DESC) = 1)"""


_DOUBLE = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$|^NaN$'"


def _parse_double(expr: str) -> str:
    return f"CASE WHEN regexp_matches(trim({expr}, ' '), {_DOUBLE}) THEN TRY_CAST(trim({expr}, ' ') AS DOUBLE) END"


_TYPED_BANDWIDTH = f"""
typed AS (
  SELECT row_key,
    try_strptime(substr(row_key, 1, 14) || '+0800', '%Y%m%d%H%M%S%z') AS ts,
    substr(row_key, 15) AS port,
    {_parse_double("max(value) FILTER (WHERE qualifier = 'in')")} AS bd_in,
    {_parse_double("max(value) FILTER (WHERE qualifier = 'out')")} AS bd_out
  FROM newest WHERE family = 'bd' GROUP BY row_key)"""

CELLS_TO_TABLE = f"""
WITH {_DECLARED}, {_resolved('bandwidth_cells')}, {_TYPED_BANDWIDTH}
SELECT row_key, ts, port, bd_in, bd_out FROM typed
"""

BANDWIDTH_TIME_RANGE_QUERY = f"""
WITH {_DECLARED}, {_resolved('bandwidth_cells')}, {_TYPED_BANDWIDTH}
SELECT row_key, ts, port, bd_in, bd_out FROM typed
WHERE row_key >= '20260305000000' AND row_key < '20260307000000'
"""

PORT_HISTORY = f"""
WITH {_DECLARED}, {_resolved('bandwidth_cells')}, {_TYPED_BANDWIDTH}
SELECT row_key, ts, port, bd_in, bd_out FROM typed WHERE port = 'xe0/0/1'
"""

CELLS_AS_OF_TIME = f"""
WITH {_DECLARED}, {_resolved('bandwidth_cells', 'c.version <= 1772928000000')}
SELECT row_key, family, qualifier, version, value FROM newest
"""

CELLS_VISIBLE_VERSIONS = f"""
WITH {_DECLARED}, {_resolved('bandwidth_cells')},
per_version AS (
  SELECT * FROM vis
  QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier, version ORDER BY seq DESC) = 1),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC) AS rank
  FROM per_version)
SELECT row_key, family, qualifier, version, value, CAST(rank AS INTEGER) AS rank
FROM ranked WHERE rank <= least(1, max_versions)
"""

CELLS_COMPACT = f"""
WITH {_DECLARED}, {_resolved('bandwidth_cells')},
per_version AS (
  SELECT * FROM vis
  QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier, version ORDER BY seq DESC) = 1),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC) AS rank
  FROM per_version)
SELECT row_key, family, qualifier, version, value, 'put' AS op, seq
FROM ranked WHERE rank <= max_versions
"""

CELLS_GET = f"""
WITH {_DECLARED}, {_resolved('bandwidth_cells')},
keys AS (SELECT DISTINCT row_key FROM port_bandwidth)
SELECT k.row_key,
  (SELECT value FROM newest n WHERE n.row_key = k.row_key AND n.family = 'bd' AND n.qualifier = 'in') AS bd_in,
  (SELECT value FROM newest n WHERE n.row_key = k.row_key AND n.family = 'bd' AND n.qualifier = 'out') AS bd_out
FROM keys k
"""

CELLS_RANGE_SCAN = f"""
WITH {_DECLARED}, {_resolved('bandwidth_cells')}
SELECT row_key, family, qualifier, version, value FROM newest
WHERE row_key >= '20260305' AND row_key < '20260307' AND family = 'bd' AND qualifier = 'in'
ORDER BY row_key, family, qualifier
"""

CELLS_SCAN_VERSIONS = f"""
WITH {_DECLARED}, {_resolved('bandwidth_cells')},
versions AS (
  SELECT * FROM vis WHERE row_key >= '20260305' AND row_key < '20260307' AND family = 'bd' AND qualifier = 'in'
  QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier, version ORDER BY seq DESC) = 1),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC) AS INTEGER) AS rank
  FROM versions)
SELECT row_key, family, qualifier, version, value, rank FROM ranked
WHERE rank <= least(3, coalesce(max_versions, 1))
ORDER BY row_key, family, qualifier, rank
"""

CELLS_REJECT_UNDECLARED = f"""
WITH {_DECLARED},
allc AS (
  SELECT DISTINCT 'bandwidth_cells' AS table_name, seq, row_key, family, qualifier, version, op FROM bandwidth_cells
  UNION ALL
  SELECT DISTINCT 'member_cells' AS table_name, seq, row_key, family, qualifier, version, op FROM member_cells)
SELECT a.* FROM allc a
WHERE NOT EXISTS (SELECT 1 FROM declared d WHERE d.table_name = a.table_name AND d.family = a.family)
"""


def _deleted_rows(table: str) -> str:
    return f"""
SELECT '{table}' AS table_name, row_key FROM (
  WITH {_DECLARED}, {_resolved(table)}
  SELECT DISTINCT row_key FROM ch WHERE op = 'put'
  EXCEPT
  SELECT DISTINCT row_key FROM vis)"""


CELLS_DELETED_ROWS = _deleted_rows("bandwidth_cells") + "\nUNION ALL\n" + _deleted_rows("member_cells") + "\n"

BANDWIDTH_RECONCILE = f"""
WITH {_DECLARED}, {_resolved('bandwidth_cells')}, {_TYPED_BANDWIDTH},
t AS (SELECT DISTINCT row_key, bd_in, bd_out FROM port_bandwidth),
keys AS (SELECT row_key FROM t UNION SELECT row_key FROM typed)
SELECT k.row_key,
  CASE
    WHEN NOT EXISTS (SELECT 1 FROM typed v WHERE v.row_key = k.row_key) THEN 'only_table'
    WHEN NOT EXISTS (SELECT 1 FROM t WHERE t.row_key = k.row_key) THEN 'only_cells'
    WHEN NOT EXISTS (
      SELECT 1 FROM t JOIN typed v ON v.row_key = t.row_key
      WHERE t.row_key = k.row_key
        AND NOT ((t.bd_in IS NOT DISTINCT FROM v.bd_in) AND (t.bd_out IS NOT DISTINCT FROM v.bd_out)))
      THEN 'match'
    ELSE 'differ' END AS status
FROM keys k
"""

MEMBER_PROFILE_TABLE = f"""
WITH {_DECLARED}, {_resolved('member_cells')},
wide AS (
  SELECT row_key,
    max(value) FILTER (WHERE family = 'id' AND qualifier = '') AS id,
    max(value) FILTER (WHERE family = 'address' AND qualifier = 'country') AS country,
    max(value) FILTER (WHERE family = 'address' AND qualifier = 'city') AS city,
    max(value) FILTER (WHERE family = 'info' AND qualifier = 'age') AS age,
    max(value) FILTER (WHERE family = 'info' AND qualifier = 'birthday') AS birthday,
    max(value) FILTER (WHERE family = 'info' AND qualifier = 'segment') AS segment
  FROM newest WHERE family IN ('id', 'address', 'info') GROUP BY row_key)
SELECT row_key,
  CASE WHEN regexp_matches(trim(id, ' '), '^[0-9]+$') THEN TRY_CAST(trim(id, ' ') AS BIGINT) END AS id,
  country, city,
  CASE WHEN regexp_matches(trim(age, ' '), '^[0-9]+$') THEN TRY_CAST(trim(age, ' ') AS INTEGER) END AS age,
  CASE WHEN regexp_matches(birthday, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
       THEN CAST(try_strptime(birthday, '%Y-%m-%d') AS DATE) END AS birthday,
  segment
FROM wide
"""

MEMBER_PUT_DELETE_GET = f"""
WITH {_DECLARED}, {_resolved('member_cells')},
keys AS (SELECT DISTINCT row_key FROM member_cells)
SELECT k.row_key,
  max(n.value) FILTER (WHERE n.family = 'id' AND n.qualifier = '') AS id,
  max(n.value) FILTER (WHERE n.family = 'address' AND n.qualifier = 'country') AS country,
  max(n.value) FILTER (WHERE n.family = 'address' AND n.qualifier = 'city') AS city,
  max(n.value) FILTER (WHERE n.family = 'info' AND n.qualifier = 'age') AS age,
  max(n.value) FILTER (WHERE n.family = 'info' AND n.qualifier = 'birthday') AS birthday,
  max(n.value) FILTER (WHERE n.family = 'info' AND n.qualifier = 'segment') AS segment
FROM keys k LEFT JOIN newest n ON n.row_key = k.row_key
GROUP BY k.row_key
"""

CELL_TABLE_ADMIN = f"""
WITH {_DECLARED}
SELECT table_name, family, max_versions, compression FROM declared
"""

CELLS_DROP_FAMILY = f"""
WITH {_DECLARED}, {_resolved('bandwidth_cells')}
SELECT row_key, family, qualifier, version, value FROM newest WHERE family <> 'meta'
"""

PORT_HOURLY_BANDWIDTH = f"""
WITH {_DECLARED}, {_resolved('bandwidth_cells')}, {_TYPED_BANDWIDTH}
SELECT port, to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour, count(*) AS readings,
  avg(bd_in) FILTER (WHERE NOT isnan(bd_in)) AS avg_in, max(bd_in) FILTER (WHERE NOT isnan(bd_in)) AS max_in,
  avg(bd_out) FILTER (WHERE NOT isnan(bd_out)) AS avg_out, max(bd_out) FILTER (WHERE NOT isnan(bd_out)) AS max_out
FROM typed WHERE ts IS NOT NULL GROUP BY ALL
"""
