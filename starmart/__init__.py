"""starmart: an incrementally loaded sales star schema on Spark.

Sales and returns deliveries land as files. They are upserted into a Bronze
table partitioned by order year and month, and a Gold star schema is kept up
to date from it: customer, product, calendar, priority and ship-mode
dimensions, a returned-orders table and a sales fact. Star queries aggregate
the fact through its dimensions.

Every step is a DataFrame transformation planned by Catalyst; storage is
Parquet written through Spark's own writers.
"""

__version__ = "0.1.0"
