"""Pre-load validation of staged feeds. None of the checks modifies a fact table."""
