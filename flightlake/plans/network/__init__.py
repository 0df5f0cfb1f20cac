"""Graph analysis of the airport network."""
