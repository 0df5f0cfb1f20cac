"""Countries, cities, airports, airlines and aircraft types from the paginated master-data API."""
