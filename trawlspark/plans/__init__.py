"""Whole-survey plans: the yearly method, all years at once, refreshes and exports."""
