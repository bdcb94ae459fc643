"""Load plans: the batch ingest, its bootstrap, exports and the reports built on the metrics log."""
