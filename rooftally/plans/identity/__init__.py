"""Entity resolution: matching addresses, ids and records that refer to the same physical home."""
