"""DataFrame transformations, from order line cleaning to retention budget allocation."""
