"""Credit scoring on Spark: from raw lending tables to default probabilities and decisions."""

__version__ = "0.1.0"
