"""Results do not depend on how the input is split into partitions."""

from __future__ import annotations

import pytest

from feedweave import jobs


def test_profile_history_ignores_stretches(spark, small_tables, monkeypatch):
    """Versions do not depend on where the feed is cut into stretches."""
    whole = {tuple(r) for r in jobs.user_profile_history(spark, small_tables).collect()}
    monkeypatch.setattr("feedweave.operators.users.STRETCH", 7)
    assert {tuple(r) for r in jobs.user_profile_history(spark, small_tables).collect()} == whole
