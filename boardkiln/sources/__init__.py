"""Reading and writing: typed tables, CSV files, SQL extracts, JDBC and version commits."""
