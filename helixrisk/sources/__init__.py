"""Readers and writers for input tables, landing files, service responses and published results."""
