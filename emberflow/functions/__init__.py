"""Column expressions used inside the jobs: code splitting, keys, exact ratios, text."""
