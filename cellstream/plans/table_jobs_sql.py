"""DuckDB SQL stating what the catalog table jobs return."""

CELLS_DROP_TABLE = """
SELECT table_name FROM (VALUES ('log_records'), ('offset_snapshots'), ('bandwidth_cells'),
                               ('port_bandwidth'), ('family_changes')) AS t(table_name)
"""

BANDWIDTH_SQL_READ = """
SELECT row_key, bd_in, bd_out FROM port_bandwidth
"""
