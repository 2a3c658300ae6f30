"""Named jobs. Each takes ``(spark, tables_dir)``, reads the input tables it
needs from that folder and returns its result as a DataFrame. Where a result
can be stated in SQL, the SQL sits beside the job as a constant ending in
``_SQL``; it runs on DuckDB over the same tables and serves as a test."""
