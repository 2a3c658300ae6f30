"""roadlake: a Spark-native data lake for road-accident and fuel-price data.

The library turns raw open-data deliveries (accident CSV files, station price
feeds, catalog API responses, a live accident topic and an operational sensor
table) into cleaned, joined and aggregated tables, using DataFrame and
Structured Streaming operators only.

Sub-packages:

* ``functions``  Column expressions (code parsing, departments, prices, JSON).
* ``sources``    Readers: lake tables, raw-zone files, archives, XML, CSV, JDBC.
* ``operators``  DataFrame -> DataFrame building blocks, grouped by domain.
* ``sinks``      Writers: Parquet, single-file JSON Lines, CSV, object store,
                 search index.
* ``streaming``  Structured Streaming jobs over the accident topic.
* ``plans``      Named jobs taking ``(spark, tables_dir)`` that read the input
                 tables and return the result DataFrame.
"""

__version__ = "0.1.0"
