"""Typed readers for stored sheets and request logs, and versioned stores."""
