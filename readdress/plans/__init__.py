"""Jobs that orchestrate operators, including snapshots, validation and publishing.

A job that modifies tables takes a ``Database`` and a new run id, and returns its ``Run``.
"""
