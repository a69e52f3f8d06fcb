"""Input readers and validation for tables, pickled batches, raw requests, feeds and reports."""
