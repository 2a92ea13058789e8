"""Readers of the board feed, the station referential and the delivery log."""
