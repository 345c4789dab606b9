"""Market metrics computed from the published sales."""
