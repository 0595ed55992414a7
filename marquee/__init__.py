"""marquee: rental-store, fuel-network and sales-history analytics as Spark DataFrame jobs.

Every operator takes DataFrames and parameters and returns a lazy DataFrame, so Catalyst
plans the whole job: filters reach the Parquet scan, aggregates run partially before
each shuffle, and adaptive execution picks join strategies from measured sizes.
"""

__all__ = ["session"]
