"""Readers and writers for typed inputs, raw lines, text reports and incrementally updated tables."""
