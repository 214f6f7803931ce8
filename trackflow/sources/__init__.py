"""Readers of the stored tables and of track files, and the table writers."""
