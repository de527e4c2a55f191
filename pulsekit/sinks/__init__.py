"""Writers: keyed versioned tables (key-value hashes, document indexes), text,
CSV and JDBC outputs.  Every keyed writer is last-write-wins per key, so
replaying a batch changes nothing."""
