"""Structured Streaming jobs: topic readers, the country topic filter, the
daily user upsert, the whole ingest, trending hashtags, matched replies and
posting sessions.

Every stream keeps a checkpoint, so a stopped query resumes from its
committed offsets.  ``foreachBatch`` work is made safe to replay: each micro-batch
writes to a folder named by its id, which a replay overwrites instead of
duplicating.
"""
