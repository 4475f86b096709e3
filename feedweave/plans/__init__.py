"""Batch jobs composed from operators and sinks: serving tables, user
merges, exports, backfills and topic publication."""
