"""Output sinks: stored tables, the catalog, exports, the event log and SQL databases."""
