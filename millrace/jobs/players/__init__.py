"""Basketball season jobs: data profiling, preprocessing and player position classification."""
