"""DataFrame transformations: cleaning, reports, profiles and analyses."""
