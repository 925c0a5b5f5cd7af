"""Readers and writers for the three tables and the landed order feed."""
