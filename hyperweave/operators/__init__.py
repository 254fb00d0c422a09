"""DataFrame operators: cleaning, graph model, degrees, projection, clustering, components."""
