"""Column expressions shared by the jobs (flags, bins, date arithmetic, text cleaning)."""
