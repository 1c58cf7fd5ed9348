"""murmur: comment analytics on Spark.

Incremental ingest of landed comment crawls and message topics, a keyed
comments table with keep-or-replace merge rules, lexicon sentiment scoring,
key-phrase extraction and the reports built on them, all as DataFrame
functions that run unchanged on a laptop or a large cluster.
"""

__version__ = "0.1.0"
