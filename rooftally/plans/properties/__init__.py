"""Property-level reports across the listing, contract and sale stages."""
