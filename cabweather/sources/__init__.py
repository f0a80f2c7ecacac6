"""Reading and writing tables, monthly trip files, weather documents and JDBC targets."""
