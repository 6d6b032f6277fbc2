"""Named jobs over a folder of tables (``<base>/<table>.parquet``).

Each job takes a SparkSession and the folder, plus its parameters, and
returns the result as a DataFrame; jobs with side effects (sinks, tables,
checkpoints) write under the session's checkpoint folder.
"""
