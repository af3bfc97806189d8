"""Column expressions shared by the jobs: exact money arithmetic, calendar labels and rule tables."""
