"""Generic DataFrame transformations, independent of the sales data model."""
