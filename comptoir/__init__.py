"""comptoir: a Spark-native banking warehouse.

Raw client and transaction exports are staged as text, profiled, cleaned and
deduplicated, loaded into a star schema (date, client and branch dimensions
around a transaction fact), validated, and reported on. Every step is a
DataFrame function built from Spark's own expressions.
"""

__version__ = "0.1.0"
