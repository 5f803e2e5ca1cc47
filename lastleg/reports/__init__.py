"""Compute, publish, update and audit the monthly partner and requestor reports."""
