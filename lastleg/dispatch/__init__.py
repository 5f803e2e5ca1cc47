"""Matching of partners to requestors and orders."""
