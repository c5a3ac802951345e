"""Reusable query patterns that preserve parallelism under data skew."""
