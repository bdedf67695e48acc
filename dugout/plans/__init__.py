"""Domain plans: ingestion builders, provider snapshots, weather, game features, model
training and scoring, and report tables."""
