"""Census block jobs: feature scaling and a neural network for house value prediction."""
