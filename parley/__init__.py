"""parley: Spark-native analytics for customer-courier delivery chats.

The library turns a mixed JSON feed of chat messages and order records into
two typed, append-only tables (``chat_messages`` and ``chat_orders``), keeps
a per-order conversation summary over them, and answers operational
questions (response times, stages, workload, data quality) with DataFrame
jobs that scale out on a Spark cluster.

Layout:

* ``parley.functions``  - Column expressions (roles, strict JSON/text parsing, UTC time math).
* ``parley.operators``  - DataFrame -> DataFrame building blocks (ingest, summary, analytics).
* ``parley.sources``    - table loading, JSON Lines reading and writing, publishing.
* ``parley.plans``      - named jobs over a folder of tables: ``job(spark, tables_dir, ...)``.
* ``parley.streaming``  - Structured Streaming ingest and incrementally maintained results.
"""

__version__ = "0.1.0"
