"""Movie recommendations using matrix factorisation and nearest-neighbour collaborative filtering."""
