"""Order demand and partner supply by location and time."""
