"""Spark-native analytics for community game servers.

The library turns raw game-server logs, community chat exports, calls to play
and fetched calendar feeds into bronze, silver and gold tables, and trains and
evaluates a high-traffic classifier on the result. Every transformation is a
lazy ``DataFrame -> DataFrame`` function; jobs in :mod:`lobbylens.plans` read
source tables from a folder, run those functions and store their tables.
"""

__all__ = ["config"]
