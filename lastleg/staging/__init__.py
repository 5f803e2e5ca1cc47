"""Load, validate, append to and archive the staging log."""
