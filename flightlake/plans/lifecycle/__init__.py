"""Entry points that set up and refresh the whole warehouse."""
