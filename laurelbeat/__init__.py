"""Spark jobs that load, validate and analyse a data warehouse of music tracks and awards."""

__version__ = "0.1.0"
