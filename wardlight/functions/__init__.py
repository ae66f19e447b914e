"""Row-level SQL expressions, and the NumPy routines that run inside tasks."""
