"""forumpulse: stress detection over forum posts, built on Spark.

The package cleans and tokenises post text with native column expressions,
learns word vectors and five MLlib classifiers, scores landed tables and
JSON message streams with the serving model, and keeps exact per-community
statistics over message topics in batch and with Structured Streaming.

Layout:

* ``functions``: Column -> Column expressions (text rules, labels, JSON).
* ``sources``: tables, message topics, CSV and snapshot folders.
* ``operators``: DataFrame -> DataFrame building blocks.
* ``plans``: whole jobs that read a folder of tables and return a result.
* ``streaming``: Structured Streaming jobs over message topics.
"""

__version__ = "0.1.0"
