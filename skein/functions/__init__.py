"""Column expressions shared by readers and analytics."""
