"""candela: daily stock-price analytics on Apache Spark.

Reports on traded value, turnover rankings and volatility, a close-price
regression, ingestion of landed CSV files and of a live bar feed (batch and
Structured Streaming), all as DataFrame / Spark SQL / MLlib jobs.

Layout:

* ``candela.functions`` - column expressions shared by the operators.
* ``candela.sources``   - readers (tables, landed CSV lines, CSV files) and sinks.
* ``candela.operators`` - DataFrame -> DataFrame building blocks.
* ``candela.plans``     - end-to-end jobs over a folder of tables.
* ``candela.streaming`` - Structured Streaming jobs over the bar feed.
"""

__version__ = "0.1.0"
