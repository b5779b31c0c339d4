"""tillroll: retail invoice analytics on Apache Spark.

The package turns raw invoice-line exports of a retailer into a star schema,
customer and daily marts, customer segments, cross-sell rules, churn models and
revenue and demand forecasts.  Every operator is a DataFrame-in,
DataFrame-out function; jobs in :mod:`tillroll.plans.jobs` wire them to input
tables and to the warehouse.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
