"""DataFrame-to-DataFrame operators: reports, quality checks, merges, constraints and deletes."""
