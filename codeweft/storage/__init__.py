"""Storage layer: scratch tables, published files and transactional table stores."""
