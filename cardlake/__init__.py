"""cardlake: card-acquiring analytics as Spark DataFrame jobs.

Operational tables are replicated into a lake, card-network files are turned
into typed tables, and finance, reconciliation, network-return, dispute and
data-quality reports are computed as composable DataFrame functions.

Layout:
    functions/   column expressions shared by many jobs (codes, text, dates, money)
    operators/   relational building blocks (scoping, joins, windows, history, checks)
    sources/     replication loads, network-file parsers, file and seed ingestion
    plans/       business reports built from the operators
    streaming/   Structured Streaming versions of the incremental jobs
    jobs.py      one function per report taking (spark, root) where root holds the tables
"""

__all__ = ["session", "tables", "jobs"]
