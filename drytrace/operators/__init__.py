"""Table operators shared by the jobs: interval and as-of joins, lookups, fills, pivots, numbering."""
