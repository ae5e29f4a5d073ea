"""Reports on listings that left the market without going under contract."""
