"""Restaurant sales and customer analytics on Spark.

Readers and conformers for the order log, sold units, diner accounts,
reviews, the daily profit-and-loss sheet and the staff list; reports that
turn them into revenue, menu, growth, customer, retention and staff views;
and streaming jobs over the order log.
"""

__version__ = "0.1.0"
