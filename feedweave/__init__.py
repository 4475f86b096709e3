"""feedweave: a Spark-native ingest for social-media post feeds.

The library turns a feed of JSON post messages into analysis-ready tables:
it parses messages against one declared schema, splits off unreadable
ones, selects posts by watched phrases, accounts and areas, routes them by
country, flattens them, normalises free-text user locations against a
gazetteer, keeps user tables up to date and writes keyed serving tables and
exports.  Every operator is a plain ``DataFrame -> DataFrame`` function
built from Spark SQL expressions, so the same code runs in batch jobs and
inside Structured Streaming micro-batches.
"""

__version__ = "0.1.0"
