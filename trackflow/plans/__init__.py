"""Multi-step jobs that read and write stored tables: loads, rebuilds and merges."""
