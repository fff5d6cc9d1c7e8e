"""Reports on delays, statuses, weather and the route network."""
