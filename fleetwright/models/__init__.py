"""Models trained on the forecast and package snapshots."""
