"""Jobs: read the tables of a folder or warehouse, run the operators and
write the results back."""
