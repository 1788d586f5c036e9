"""Writers for published snapshots and merged (upserted) tables."""
