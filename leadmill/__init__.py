"""Leadmill: PySpark pipelines that turn captured web pages into scored sales leads and reports."""

__version__ = "0.1.0"
