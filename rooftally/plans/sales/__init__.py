"""Reports on completed sales: counts, prices, timing and brokerage market share."""
