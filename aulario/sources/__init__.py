"""Input sources: landed tables, delivered CSV, JSON and XML files, and log lines."""
