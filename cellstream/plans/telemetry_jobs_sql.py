"""DuckDB SQL stating what the telemetry jobs return, over the log table as a view."""

_READINGS = r"""
records AS (
  SELECT * FROM log_records WHERE topic = 'port-stats'
  QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY "offset") = 1),
texts AS (SELECT *, try(decode(value)) AS txt FROM records),
readings AS (
  SELECT topic, "partition", "offset",
    json_extract_string(txt, '$.cNum') AS cnum, json_extract_string(txt, '$.portid') AS portid,
    CAST(json_extract(txt, '$.data') AS DOUBLE) AS data, "timestamp" AS ts
  FROM texts
  WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
    AND json_type(txt, '$.cNum') = 'VARCHAR' AND json_type(txt, '$.portid') = 'VARCHAR'
    AND json_type(txt, '$.data') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT', 'UHUGEINT'))"""

TELEMETRY_PARSE_VALIDATE = f"""
WITH {_READINGS}
SELECT topic, "partition", "offset", cnum, portid, data, ts FROM readings
"""

TELEMETRY_LATEST_PER_PORT = f"""
WITH {_READINGS}
SELECT cnum, portid, data, ts, "partition", "offset" FROM readings
QUALIFY row_number() OVER (PARTITION BY cnum, portid ORDER BY ts DESC, "partition" DESC, "offset" DESC) = 1
"""
