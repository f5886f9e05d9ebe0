"""Read source tables and manage stages, snapshots, exports and updatable tables."""
