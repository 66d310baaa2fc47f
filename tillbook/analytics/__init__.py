"""Customer, product, market basket and returns analytics."""
