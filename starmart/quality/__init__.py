"""Read-only jobs that profile, validate and reconcile the warehouse layers."""
