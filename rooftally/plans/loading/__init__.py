"""Initialize the store, load deliveries and refresh stored reports."""
