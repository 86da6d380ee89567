"""Data sources and sinks: stages, feeds, tables and shared scratch space."""
