"""Column expressions shared by the jobs: parsing, safe arithmetic, labels, rules."""
