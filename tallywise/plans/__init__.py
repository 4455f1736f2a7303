"""Shared query plan patterns: lineage truncation, size-checked broadcasts, skew handling and partial aggregation."""
