"""DataFrame-to-DataFrame statistics and transformations, over a whole table or per group."""
