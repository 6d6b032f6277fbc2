"""DuckDB SQL stating what some single-operator jobs return."""

from cellstream.plans.cell_jobs_sql import _DECLARED, _resolved
from cellstream.plans.offset_jobs_sql import _ITEMS

LOG_SUBSCRIBE = """
SELECT topic, "partition", "offset", key, value, "timestamp" FROM log_records
WHERE topic IN ('verse-feed', 'rack-report')
"""

TABLE_LIST = """
SELECT table_name FROM (VALUES ('log_records'), ('offset_snapshots'), ('bandwidth_cells'), ('member_cells'),
                               ('port_bandwidth'), ('family_changes')) AS t(table_name)
"""

LOG_RESUME_OFFSETS = f"""
WITH {_ITEMS},
records AS (
  SELECT * FROM log_records
  QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY "offset") = 1),
starts AS (
  SELECT r.topic, r."partition", greatest(min(r."offset"), coalesce(max(p.next_offset), min(r."offset"))) AS s
  FROM records r LEFT JOIN positions p
    ON p.group_id = 'ingest-main' AND p.topic = r.topic AND p."partition" = r."partition"
  GROUP BY r.topic, r."partition")
SELECT r.topic, r."partition", r."offset", r.key, r.value, r."timestamp"
FROM records r JOIN starts s USING (topic, "partition") WHERE r."offset" >= s.s
"""

CELLS_SELECT_COLUMNS = f"""
WITH {_DECLARED}, {_resolved('bandwidth_cells')}
SELECT row_key, family, qualifier, version, value FROM newest WHERE family = 'bd' AND qualifier = 'out'
ORDER BY row_key, family, qualifier
"""

CELLS_RETAIN_VERSIONS = f"""
WITH {_DECLARED}, {_resolved('member_cells')},
per_version AS (
  SELECT * FROM vis
  QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier, version ORDER BY seq DESC) = 1),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC) AS rank
  FROM per_version)
SELECT row_key, family, qualifier, version, value, CAST(rank AS INTEGER) AS rank
FROM ranked WHERE rank <= least(3, max_versions)
"""

CELLS_PUT = f"""
WITH {_DECLARED}, {_resolved('member_cells')}
SELECT row_key, family, qualifier, version, value FROM newest
"""

CELLS_CREATE_OR_REPLACE = CELLS_PUT
