"""DataFrame-to-DataFrame transformations, independent of where the tables are stored."""
