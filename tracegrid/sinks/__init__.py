"""Writers for partitioned tables, annotated text files and restartable rewrites."""
