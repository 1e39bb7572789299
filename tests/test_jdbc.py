"""Options of the parallel JDBC read (no database is reachable in the tests)."""

from __future__ import annotations

from paylake.sources.jdbc import read_options


def test_ranges_cover_the_largest_id():
    opts = read_options("jdbc:postgresql://db/payments", "transactions", "order_id", 1, 1000, 8)
    assert opts["partitionColumn"] == "order_id"
    assert opts["lowerBound"] == "1"
    assert opts["upperBound"] == "1001"
    assert opts["numPartitions"] == "8"


def test_at_least_one_partition():
    assert read_options("jdbc:postgresql://db/payments", "t", "order_id", 5, 5, 0)["numPartitions"] == "1"
