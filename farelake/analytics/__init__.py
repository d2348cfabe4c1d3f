"""Demand, revenue and trip flow reports, computed from silver trips."""
