"""DataFrame transformations that process all lists at once."""
