"""Reusable DataFrame operators, independent of any specific table, file or job."""
