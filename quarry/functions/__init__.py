"""Column expressions shared by the jobs: tokenisers, tolerant casts, HTML extraction."""
