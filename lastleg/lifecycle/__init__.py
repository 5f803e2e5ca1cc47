"""Order lifecycle analysis."""
