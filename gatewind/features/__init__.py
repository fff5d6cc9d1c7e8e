"""Point-in-time features that extend the gold training rows."""
