"""Delay prediction with Spark ML. Models are trained only on rows before a cut-off and evaluated on later rows."""
