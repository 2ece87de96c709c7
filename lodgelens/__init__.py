"""Short-term rental market analytics on Spark: from listing files to facts, marts and models."""

__version__ = "0.1.0"
