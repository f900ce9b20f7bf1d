"""Parse notebook and SQL repositories into tables of files, cells, parameters and data flows."""
