"""Where data enters and leaves: feed schemas, file and database readers, the warehouse store."""
