"""Models learned from the source tables.

Each job takes a session, a folder of tables and optionally `out_dir`. There it keeps the fitted model, if
it has one, and a report of its quality on data that the model has not seen.
"""
