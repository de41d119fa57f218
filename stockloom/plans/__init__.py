"""Multi-step jobs that load, store and publish tables."""
