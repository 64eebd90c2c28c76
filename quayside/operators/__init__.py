"""What a load does: tables and publishing, shaping batches, the upsert
plan, the four load modes, line loads with quarantine, audits and profiles,
and storage layouts."""
