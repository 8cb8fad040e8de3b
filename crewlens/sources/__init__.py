"""Reading source tables and export files, and writing result tables safely."""
