"""DataFrame operators: line features, key merge, tiers, history, metrics."""
