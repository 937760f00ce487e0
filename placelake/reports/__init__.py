"""Read-only audits of snapshots, identifiers, facts and the catalogue."""
