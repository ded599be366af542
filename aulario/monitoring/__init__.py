"""Maintenance and health checks for the run monitor table and the event log."""
