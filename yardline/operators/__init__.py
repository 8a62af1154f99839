"""DataFrame-to-DataFrame operators of the warehouse, features, rankings and checks."""
