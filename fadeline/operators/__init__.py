"""DataFrame transformations, each usable with ``DataFrame.transform``."""
