"""Delivery partner performance and network analytics."""
