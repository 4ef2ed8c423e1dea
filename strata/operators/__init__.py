"""Reusable DataFrame operators: newest row per key, validity intervals, dense keys,
quantile groups, enrichment and lookup joins, orphan detection and quality predicates."""
