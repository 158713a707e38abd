"""News article jobs: text feature extraction and fake news classification."""
