"""Job storage with idempotent writes: checkpoints, tables and outboxes."""
