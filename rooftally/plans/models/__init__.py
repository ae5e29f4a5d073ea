"""Statistical models of prices, risk and volume."""
