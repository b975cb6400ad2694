"""Complete jobs. Each takes paths and settings, writes its output, and returns that output read back from storage."""
