"""Sinks: versioned snapshots, snapshot retention, and incrementally merged tables."""
