"""Statistical sales models, fitted on the cluster using the full fact table."""
