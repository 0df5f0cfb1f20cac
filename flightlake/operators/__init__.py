"""Generic DataFrame operators with no aviation-specific logic.

All of them tolerate data skew, where a single key holds a large share of the rows: groups are either
pre-aggregated before the shuffle or split across multiple tasks.
"""
