"""Whole queries over a folder of input tables, and the batch backfill job."""
