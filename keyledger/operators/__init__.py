"""Reusable DataFrame operators.

Each takes and returns DataFrames and is planned by Catalyst; nothing here
collects rows to the driver.
"""
