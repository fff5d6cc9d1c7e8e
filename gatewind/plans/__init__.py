"""Multi-step jobs that build or refresh a whole lakehouse."""
