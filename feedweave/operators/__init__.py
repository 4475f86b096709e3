"""Operators: DataFrame -> DataFrame transformations over parsed feeds and
stored tables."""
