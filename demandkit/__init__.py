"""demandkit: commercial analytics for sell-in transactions on Apache Spark.

Every operator takes and returns Spark DataFrames and works on all products at
once: the audit, cleaning flags, weekly panels, forecasts, price elasticity,
promotion uplift and warehouse allocation are Spark jobs keyed by product.
"""

__version__ = "0.1.0"
