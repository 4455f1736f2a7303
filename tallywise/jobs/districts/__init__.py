"""District arrest rates: clustering and outlier detection."""

__all__ = []
