"""Reading master tables and correction batches; writing snapshots and run tables."""
