"""Data quality checks and repairs for raw files and the bronze and silver layers."""
