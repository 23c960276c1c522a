"""Reading source tables and storing results."""
