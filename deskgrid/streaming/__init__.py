"""Structured Streaming forms of the event-driven jobs.

Each stream gives the same rows as its batch form. One query writes one
table, and tables that derive from another's rows follow that table as a
stream. Ids already seen are kept in the query's state, so no micro-batch
reads what earlier ones wrote, and restarts lose nothing and repeat nothing.
The state grows by one id for each row: keep it on disk with Spark's RocksDB
state store.
"""
