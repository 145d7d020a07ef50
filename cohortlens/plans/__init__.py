"""Jobs composed from the operators: ingest, prepare, profile, drift, models, scores, export."""
