"""DataFrame operators. Unused columns are passed through unless the operator aggregates."""
