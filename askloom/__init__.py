"""Turn the raw downloads of a hosted survey service into analysis-ready Spark tables."""

__version__ = "0.1.0"
