"""Account risk analytics over bank transfers, on Apache Spark."""

__version__ = "0.1.0"
