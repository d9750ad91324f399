"""Column expressions shared by every operator: codes, exact rounding and dates."""
