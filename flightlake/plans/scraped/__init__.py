"""Flight histories scraped from a flight tracker."""
