"""Writers: records, report views, the archive ledger, the run log and
download bodies.  Every writer overwrites only the partitions (runs) it
writes, so a rerun of the same run replaces its own output and nothing else."""
