"""Load, maintain and analyse card transactions and consumer credit records with Apache Spark."""

__version__ = "0.1.0"
