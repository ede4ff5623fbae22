"""Generic DataFrame transformations, independent of storage paths and specific datasets."""
