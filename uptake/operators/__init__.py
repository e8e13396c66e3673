"""Table-in, table-out operators. Each takes and returns DataFrames."""
