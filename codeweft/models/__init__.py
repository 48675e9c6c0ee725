"""Models trained on the library and its dictionaries."""
