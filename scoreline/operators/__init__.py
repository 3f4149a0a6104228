"""DataFrame operators: parsing and flattening of feed elements, keyed merges,
constraint checks, team statistics and league tables, reports, ordered scans,
and the rating, graph and prediction models."""
