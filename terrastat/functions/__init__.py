"""Column expressions: text matching and trimming, coded attributes, rates and labels."""
