"""DataFrame-to-DataFrame operators: resolution, validation, versioning, reports and profiles."""
