"""Multi-step jobs over a warehouse: loads, builds, refreshes and checks."""
