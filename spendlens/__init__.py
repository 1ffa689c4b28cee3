"""Spending analytics for any number of household ledgers, on Apache Spark.

``functions`` contains column expressions, ``operators`` DataFrame transformations and ``models``
forecasting models. ``plans`` and ``streaming`` combine them with ``sources`` into end-to-end jobs.
"""

__version__ = "0.1.0"
