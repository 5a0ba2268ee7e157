"""Parse and enrich place descriptions such as '12 km NNE of Town, Country'."""
