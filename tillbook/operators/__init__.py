"""DataFrame transformations: business rules and skew-resistant building blocks."""
