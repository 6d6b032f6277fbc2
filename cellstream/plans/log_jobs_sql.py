"""DuckDB SQL stating what the log jobs return, over the log table as a view.

``records`` keeps one row per (topic, partition, offset), as the jobs do.
"""

_RECORDS = """
records AS (
  SELECT * FROM log_records
  QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY "offset") = 1)"""

BATCH_OFFSET_RANGES = f"""
WITH {_RECORDS},
b AS (SELECT topic, "partition", min("offset") AS s, max("offset") AS e FROM records GROUP BY ALL),
r AS (SELECT topic, "partition", s, e, unnest(range(0, (e - s) // 50 + 1)) AS batch_id FROM b)
SELECT CAST(r.batch_id AS BIGINT) AS batch_id, r.topic, r."partition",
  s + r.batch_id * 50 AS from_offset, least(s + (r.batch_id + 1) * 50, e + 1) AS until_offset,
  CAST((SELECT count(*) FROM records x WHERE x.topic = r.topic AND x."partition" = r."partition"
        AND x."offset" >= s + r.batch_id * 50 AND x."offset" < least(s + (r.batch_id + 1) * 50, e + 1))
       AS BIGINT) AS records
FROM r
"""

BATCH_LOAD_PROFILE = f"""
WITH {_RECORDS},
b AS (SELECT topic, "partition", min("offset") AS s FROM records GROUP BY ALL),
x AS (SELECT r.topic, r."partition", (r."offset" - b.s) // 50 AS batch_id, coalesce(octet_length(r.value), 0) AS len
      FROM records r JOIN b USING (topic, "partition")),
p AS (SELECT topic, batch_id, "partition", count(*) AS n, sum(len) AS bytes FROM x GROUP BY ALL)
SELECT topic, CAST(batch_id AS BIGINT) AS batch_id, CAST(sum(n) AS BIGINT) AS records,
  CAST(count(*) AS BIGINT) AS partitions, CAST(sum(bytes) AS BIGINT) AS bytes,
  CAST(max(n) AS BIGINT) AS max_partition_records
FROM p GROUP BY topic, batch_id
"""

PARTITION_LOAD = f"""
WITH {_RECORDS},
p AS (SELECT topic, "partition", count(*) AS records, min("offset") AS first_offset, max("offset") AS last_offset,
        CAST(sum(coalesce(octet_length(value), 0)) AS BIGINT) AS bytes FROM records GROUP BY ALL)
SELECT topic, "partition", records, first_offset, last_offset, bytes,
  records / sum(records) OVER (PARTITION BY topic) AS share
FROM p
"""

TOP_KEYS_PER_TOPIC = f"""
WITH {_RECORDS},
c AS (SELECT topic, key, count(*) AS records FROM records WHERE key IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY records DESC, key ASC) AS rank FROM c)
SELECT topic, CAST(rank AS INTEGER) AS rank, key, records FROM r WHERE rank <= 10
"""

KEY_PARTITION_SPREAD = f"""
WITH {_RECORDS}
SELECT topic, key, count(DISTINCT "partition") AS partitions, count(*) AS records
FROM records WHERE key IS NOT NULL GROUP BY topic, key HAVING count(DISTINCT "partition") >= 2
"""

RETRY_DUPLICATES = f"""
WITH {_RECORDS}
SELECT a.topic, a."partition", a."offset", min(b."offset") AS first_offset
FROM records a JOIN records b
  ON a.topic = b.topic AND a."partition" = b."partition" AND a.key IS NOT DISTINCT FROM b.key
  AND a.value = b.value AND b."offset" < a."offset"
WHERE a.value IS NOT NULL
GROUP BY a.topic, a."partition", a."offset"
"""

LATE_RECORDS = f"""
WITH {_RECORDS},
w AS (SELECT topic, "partition", "offset", "timestamp",
        max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
      FROM records)
SELECT topic, "partition", "offset", "timestamp",
  CAST((epoch_us(prior_max) - epoch_us("timestamp")) // 1000 AS BIGINT) AS lag_ms
FROM w WHERE epoch_us("timestamp") < epoch_us(prior_max) - 60000 * 1000
"""

TOPIC_MINUTE_THROUGHPUT = f"""
WITH {_RECORDS}
SELECT topic, to_timestamp(floor(epoch_us("timestamp") / 60000000) * 60) AS minute, count(*) AS records,
  CAST(sum(coalesce(octet_length(value), 0)) AS BIGINT) AS bytes, count(DISTINCT "partition") AS partitions
FROM records GROUP BY ALL
"""
