"""PySpark order fulfilment and stock analytics for a web shop with a remote warehouse."""

__version__ = "0.1.0"
