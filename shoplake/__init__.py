"""Spark-native commerce analytics.

Raw customer and purchase exports are landed (bronze), cleaned and joined
(silver), and turned into revenue, growth, customer and product tables (gold).
Customers are scored for churn with a Spark ML random forest, gold tables are
published as documents for serving, and shop activity events are decoded and
watched with Structured Streaming for high-value purchases and traffic spikes.

Every operator is a ``DataFrame -> DataFrame`` function: nothing is collected
to the driver, and I/O happens only in ``sources`` and ``plans``.
"""

__version__ = "0.1.0"
