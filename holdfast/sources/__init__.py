"""Schema-validated readers and atomic writers."""
