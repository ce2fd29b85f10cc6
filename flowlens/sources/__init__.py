"""Readers and writers of the tables and files flowlens exchanges."""
