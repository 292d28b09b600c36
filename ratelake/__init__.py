"""ratelake: batch and streaming ingestion and analytics for business, review and user data.

The library is plain functions over Spark DataFrames and Columns:

* ``ratelake.entities``  -- the three entity schemas, keys and topics
* ``ratelake.functions`` -- Column expressions (state names, decimals, dates, text cleaning)
* ``ratelake.sources``   -- files, message topics, keyed stores, snapshots and warehouse tables
* ``ratelake.operators`` -- decode, latest-by-key, duplicate gate, explode, change capture, graph
* ``ratelake.plans``     -- the curated jobs and reports, one function per job
* ``ratelake.streaming`` -- micro-batch runners and incrementally maintained stream views
"""

from ratelake.entities import BUSINESS, REVIEW, USER, ENTITIES

__all__ = ["BUSINESS", "REVIEW", "USER", "ENTITIES"]
