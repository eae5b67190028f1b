"""DataFrame -> DataFrame operators over snapshots and history."""
