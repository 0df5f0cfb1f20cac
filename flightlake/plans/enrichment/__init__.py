"""Point-in-time joins of flights to the weather and statistics known at departure."""
