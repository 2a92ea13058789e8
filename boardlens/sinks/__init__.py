"""Writers of the report, the clean events, the rejects and the run audit."""
