"""Generic DataFrame operators with no delivery-specific logic."""
