"""A Bronze/Silver/Gold data lake for market prices and financial news, built on PySpark."""

__version__ = "0.1.0"
