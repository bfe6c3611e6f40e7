"""DataFrame -> DataFrame operators: cleaning, features, RFM, returns, reporting models, checks."""
