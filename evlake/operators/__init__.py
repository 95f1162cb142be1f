"""DataFrame-to-DataFrame operators: reshaping, casts, checks, profiles and rankings."""
