"""Live surge alerts and the key table behind the live jobs."""

from __future__ import annotations

import pytest
from tagharvest.streaming import key_table


def test_segments_cover_all_batches_once():
    for end in range(1, 700):
        found = key_table.cover(0, end)
        batches = [b for level, number in found for b in range(number * 16**level, (number + 1) * 16**level)]
        assert batches == list(range(end)) and len(found) <= 15 * 3
