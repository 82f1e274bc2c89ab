"""quotestar: historical stock-exchange quotes on Spark.

Reads zipped fixed-width quote archives into a typed staging table, builds
and audits a star schema around a quote fact, and answers volume, price and
activity questions over it, all as Spark DataFrame plans.
"""

__version__ = "0.1.0"
