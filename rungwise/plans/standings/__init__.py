"""Time series reports on standings snapshots."""
