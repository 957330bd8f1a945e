"""Analyses of the opponent graph and the win graph."""
