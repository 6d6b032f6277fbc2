"""DuckDB SQL stating what the offset jobs return, over the snapshot and log tables as views."""

_ITEMS = r"""
snaps AS (SELECT DISTINCT group_id, topic, offsets, saved_at FROM offset_snapshots),
items AS (
  SELECT group_id, topic, offsets, saved_at, trim(raw, ' ') AS item, pos
  FROM (SELECT *, unnest(string_split(offsets, ',')) AS raw,
          generate_subscripts(string_split(offsets, ','), 1) AS pos FROM snaps)),
good AS (
  SELECT group_id, topic, offsets, saved_at, pos,
    CAST(split_part(item, ':', 1) AS INTEGER) AS "partition", CAST(split_part(item, ':', 2) AS BIGINT) AS next_offset
  FROM items WHERE regexp_matches(item, '^[0-9]+:[0-9]+$')),
per_snapshot AS (
  SELECT * FROM good
  QUALIFY row_number() OVER (PARTITION BY group_id, topic, offsets, saved_at, "partition" ORDER BY pos DESC) = 1),
positions AS (
  SELECT group_id, topic, "partition", next_offset, saved_at FROM per_snapshot
  QUALIFY row_number() OVER (PARTITION BY group_id, topic, "partition" ORDER BY saved_at DESC, next_offset DESC) = 1)"""

OFFSETS_LOAD = f"""
WITH {_ITEMS}
SELECT group_id, topic, "partition", next_offset, saved_at FROM positions
"""

OFFSETS_SNAPSHOT_TEXT = f"""
WITH {_ITEMS}
SELECT group_id, topic, string_agg(CAST("partition" AS VARCHAR) || ':' || CAST(next_offset AS VARCHAR), ','
                                   ORDER BY "partition") AS offsets
FROM positions GROUP BY group_id, topic
"""

OFFSET_REGRESSIONS = f"""
WITH {_ITEMS},
w AS (SELECT group_id, topic, "partition", saved_at, next_offset,
        lag(next_offset) OVER (PARTITION BY group_id, topic, "partition" ORDER BY saved_at, next_offset)
          AS previous_offset
      FROM per_snapshot)
SELECT group_id, topic, "partition", saved_at, previous_offset, next_offset FROM w
WHERE next_offset < previous_offset
"""

OFFSETS_HISTORY_TABLE = f"""
WITH {_ITEMS},
numbered AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY group_id, topic ORDER BY saved_at, offsets NULLS FIRST) - 1
                 AS BIGINT) AS commit_id
  FROM snaps)
SELECT p.group_id, p.topic, p."partition", p.next_offset, n.commit_id, p.saved_at
FROM per_snapshot p JOIN numbered n
  ON n.group_id = p.group_id AND n.topic = p.topic AND n.offsets = p.offsets AND n.saved_at = p.saved_at
"""

_LOG_RECORDS = """
records AS (
  SELECT * FROM log_records
  QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY "offset") = 1),
bounds AS (SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset
           FROM records GROUP BY ALL)"""

CONSUMER_LAG = f"""
WITH {_ITEMS}, {_LOG_RECORDS},
pairs AS (SELECT DISTINCT group_id, topic FROM offset_snapshots),
pos AS (
  SELECT g.group_id, b.topic, b."partition", b.last_offset + 1 AS end_offset,
    least(greatest(coalesce(p.next_offset, b.first_offset), b.first_offset), b.last_offset + 1) AS position
  FROM pairs g JOIN bounds b ON b.topic = g.topic
  LEFT JOIN positions p ON p.group_id = g.group_id AND p.topic = b.topic AND p."partition" = b."partition")
SELECT group_id, topic, "partition", end_offset, position, end_offset - position AS lag,
  (SELECT count(*) FROM records r WHERE r.topic = pos.topic AND r."partition" = pos."partition"
     AND r."offset" >= pos.position) AS unread
FROM pos
"""

OFFSETS_COMMIT = f"""
WITH {_ITEMS}, {_LOG_RECORDS},
starts AS (
  SELECT b.topic, b."partition", b.last_offset,
    greatest(coalesce(p.next_offset, b.first_offset), b.first_offset) AS s
  FROM bounds b LEFT JOIN positions p
    ON p.group_id = 'ingest-main' AND p.topic = b.topic AND p."partition" = b."partition"),
runs AS (SELECT topic, max(CAST(ceil((last_offset + 1 - s) / 50) AS BIGINT)) AS n FROM starts GROUP BY topic),
grid AS (SELECT s.*, unnest(range(0, r.n)) AS batch_id FROM starts s JOIN runs r USING (topic) WHERE r.n > 0)
SELECT 'ingest-main' AS group_id, topic, CAST(batch_id AS BIGINT) AS batch_id, "partition",
  greatest(s, least(s + (batch_id + 1) * 50, last_offset + 1)) AS next_offset
FROM grid
"""
