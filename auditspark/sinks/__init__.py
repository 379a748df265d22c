"""CSV exports, versioned outputs and compressed bundles."""
