"""Spark analytics for a social network: profiles, follows, an activity log and points to cluster."""

__version__ = "0.1.0"
