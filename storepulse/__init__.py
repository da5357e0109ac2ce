"""App-store review analytics on Spark: collection, cleaning, KPIs and charts."""

__version__ = "0.2.0"
