"""Readers and writers: landing files, databases and stored tables."""
