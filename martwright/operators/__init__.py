"""General-purpose DataFrame operators that Spark either lacks or implements by moving all data to one partition."""
