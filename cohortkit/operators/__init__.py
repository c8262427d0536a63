"""Reusable DataFrame operators: as-of joins, lookups, per-group picks and
globally ordered running sums that stay distributed."""
