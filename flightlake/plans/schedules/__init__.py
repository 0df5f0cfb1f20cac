"""Published flight schedules and the routes derived from them."""
