"""Price indexes and predictive models fitted to the published sales."""
