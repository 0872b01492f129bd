"""DataFrame-to-DataFrame transforms: cleaning, reports, markets and analytics."""
