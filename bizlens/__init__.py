"""Spark-native analytics for customer, order and ledger tables.

The package turns raw operational tables (diner purchases, delivery orders,
subscription events, storage-node stays, bank transactions and weekly retail
sales) into cleaned tables and business metrics. Every job is a lazy
DataFrame plan built from Spark's own operators, so the same code runs on a
laptop or a cluster.

Layout:
    sources/    declared schemas, reads, overwriting writes, shared work folders
    functions/  column expressions: exact ratios, text cleaning, date parsing
    operators/  reusable DataFrame operators: ranking, sequences, balances, shares
    plans/      the business questions, one module per area
    streaming/  incrementally maintained tables (streams and batch merges)
    session.py  a session configured for these jobs (adaptive execution, RocksDB state)
    cli.py      ``python -m bizlens list|run``
"""

__version__ = "0.1.0"
