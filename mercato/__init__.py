"""mercato: an order-warehouse toolkit on Spark DataFrames.

Raw order messages land append-only (bronze), are parsed and reduced to one
row per order (silver), and become a star schema of order and item facts with
customer, product, seller and date dimensions (gold). Every step is a plain
``DataFrame -> DataFrame`` function; only sinks, the quality gate and the
warehouse refresh run Spark jobs.
"""

__all__ = ["schemas"]
