"""tidemark: point-in-time financial data pipelines on Spark.

Landed vendor files (equity and crypto bars, yield curves, level series,
revision histories, fund holdings, scraped index changes and web pages) are
turned into clean keyed tables with DataFrame transformations that handle all
symbols, series and indexes at once.

Layout:

- ``functions``  column expressions (cleaning, parsing, hashing, dates)
- ``sources``    readers and writers at the edges (landed tables, delimited
                 files, HTML pages)
- ``operators``  DataFrame -> DataFrame building blocks per domain
- ``plans``      end-to-end jobs that read landed tables, write the stored
                 tables and return a result DataFrame
- ``streaming``  Structured Streaming versions of the recurring jobs
"""

__version__ = "0.1.0"
