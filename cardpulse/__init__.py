"""Card fraud feature engineering, feature stores, training and scoring on Apache Spark."""

__version__ = "0.1.0"
