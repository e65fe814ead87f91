"""DataFrame transformations that derive stock characteristics from raw sheet rows."""
