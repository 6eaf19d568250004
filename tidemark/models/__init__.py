"""Jobs that train models on the synced tables, save the models and score every row."""
