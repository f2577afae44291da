"""Spark jobs that turn recurring exports of course material into tracked rights reviews."""

__version__ = "0.1.0"
