"""Predefined reports and jobs that run on a directory of input tables.

Every query takes `(spark, data_dir)` and returns a DataFrame. Queries that write output use a new
directory under `spark.checkpoint.dir`; call `leadlight.plans` directly to set the output paths.
Each module has a matching `_sql` module with DuckDB reference queries for the tests.
"""

from datetime import datetime

# Default as-of timestamp (UTC) that queries use as the current time.
AS_OF = datetime(2025, 8, 15, 12)
