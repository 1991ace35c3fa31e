"""Jobs: each function takes ``(spark, data_dir)``, reads the stored tables
from ``data_dir`` and returns the result DataFrame. Reference SQL constants
beside them state the same results for DuckDB over the same tables."""
