"""Sources and sinks for files, the data lake, the warehouse and the CDC topic."""
