"""tessera: an e-commerce event lakehouse built on Spark DataFrames.

Message-bus records are decoded into typed bronze tables, summarised into silver
tables and published as gold marts. Late-arriving session events are classified,
routed, windowed and recomputed, and every layer can be checked for data quality
with an audit trail.

Subpackages
-----------
sources    reading tables and message-bus topics (batch and streaming)
functions  reusable column expressions (time parsing, id parsing, grading)
operators  DataFrame -> DataFrame transformations for each layer
streaming  Structured Streaming jobs (ingestion, dedup, incremental summaries)
plans      runnable jobs that read a folder of tables and return a result
"""

__version__ = "0.1.0"
