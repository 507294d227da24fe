"""lumenfold: batch and streaming analytics over taxi, film, HR and market data on Apache Spark.

Every job is a lazy DataFrame plan built from Spark's public API. Operators live in
``operators`` (reusable relational building blocks), ``functions`` (column expressions),
``sources`` (readers, writers, JDBC and catalog helpers), ``plans`` (the analyses, one
module per data domain) and ``streaming`` (Structured Streaming jobs).
"""

__all__ = ["operators", "functions", "sources", "plans", "streaming"]
