"""DataFrame transformations: cleaning steps and reusable operators that handle key skew."""
