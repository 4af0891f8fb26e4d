"""waitlens: Spark-native analytics for periodic surgical wait-list releases."""

__version__ = "0.1.0"
