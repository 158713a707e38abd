"""Wine samples: exploratory analysis and binary classification of wine quality."""
