"""Ballast: a credit-risk data mart and stress-testing engine on PySpark."""

__version__ = "0.1.0"
