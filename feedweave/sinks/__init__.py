"""Writers: staged and partitioned tables, CSV exports,
topics and relational tables."""
