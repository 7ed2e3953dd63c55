"""Streaming queries that update lake tables as new files arrive.

Late data is always accepted, so there are no watermarks. Every merge is commutative and idempotent,
so results are independent of batch boundaries, batch order, replays and restarts.
"""
