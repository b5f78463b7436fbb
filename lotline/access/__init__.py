"""Row-level security by business unit."""
