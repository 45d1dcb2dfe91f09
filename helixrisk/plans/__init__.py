"""Batch jobs. Each reads its inputs, quarantines invalid rows and publishes tables to an output directory."""
