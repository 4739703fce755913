"""Readers and writers of the raw exports and the stage tables."""
