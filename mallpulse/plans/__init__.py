"""Named reports and jobs.  Each public function takes ``(spark, data_dir)``
plus keyword parameters with the shop's defaults, reads the tables it needs
from ``data_dir`` and returns a DataFrame.  SQL constants beside them state
the same results for DuckDB over views named after the tables.
"""
