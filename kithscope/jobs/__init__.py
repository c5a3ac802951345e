"""Batch entry points: each reads input paths, runs an operator and writes its output."""
