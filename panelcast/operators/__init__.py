"""DataFrame-to-DataFrame transformations, independent of data sources and storage."""
