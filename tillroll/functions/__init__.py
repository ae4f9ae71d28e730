"""Column-level helpers: exact decimal ratios, price conforming and month arithmetic."""
