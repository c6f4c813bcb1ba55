"""DataFrame -> DataFrame steps: panels, features, splits, backtests, metrics,
reports, portfolio weights and request parsing."""
