"""DataFrame operators: cleaning, profiles, batches, alignment, de-duplication, windows."""
