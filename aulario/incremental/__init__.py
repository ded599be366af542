"""Incremental loads that update stored results from new deliveries without a full reload."""
