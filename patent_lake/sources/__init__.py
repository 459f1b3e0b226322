"""Readers: landed tables, the paged search API, detail fetches, JDBC and the task queue."""
