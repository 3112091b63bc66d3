"""A sales warehouse on PySpark: extract, land, load, validate, model and report."""
