"""Table readers and writers for directories, databases and CSV deliveries."""
