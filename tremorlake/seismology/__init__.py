"""Analyses of the event catalog: activity, aftershocks, zones and event identity."""
