"""Writers: report tables, partitions and day partitions, each write replacing what it owns."""
