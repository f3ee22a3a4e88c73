"""Social posts on climate change: selecting, cleaning and storing each text once."""
