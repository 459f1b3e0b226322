"""Writers: the output store, files, JDBC and the task queue."""
