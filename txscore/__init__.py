"""Card-fraud scoring on Spark: load, enrich, profile, train, evaluate and score transactions."""

__version__ = "0.1.0"
