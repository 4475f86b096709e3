"""Readers: the message feed, archives, the gazetteer and relational tables."""
